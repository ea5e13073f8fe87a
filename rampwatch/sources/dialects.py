"""CSV options for result files: standard quoting, a header row, and no whitespace trimming."""

_COMMON_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Nulls are written as unquoted empty fields and empty strings as a pair of quotes.
CSV_WRITE_OPTIONS = {
    **_COMMON_CSV_OPTIONS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Reads files written with CSV_WRITE_OPTIONS, using one task per part file as on write. Empty strings are preserved
# because nullValue is set to a Unicode noncharacter that only unquoted empty fields are mapped to.
CSV_READ_OPTIONS = {
    **_COMMON_CSV_OPTIONS,
    "enforceSchema": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\uffff",
}
