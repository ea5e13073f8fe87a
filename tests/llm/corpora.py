"""Small test corpora. All text is synthetic, and the garbled samples are intentional."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka ki ku ra ri ru ta ti tu na ni nu ma mi mu sa si su".split(),
    "bb": "sch ung ein ber lich keit pf tz ach ö ü ver ge zu".split(),
    "cc": "eau oux é è ç ier elle oi ment que ai on ré vi".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    "One  TWO three ",
    "  leading and trailing  ",
    "12345 67890 !!! ???",
    "a\x00b \x1c\x85 no break space",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ straße 日本語のテキスト 😀😀 é́",
    "▁marker▁ inside ▁ ▁▁ text▁",
    "<s> </s> <unk> <0x0A>",
    "ha " * 300,
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "x" * 70_000,
    " " * 100 + "wide" + " " * 37 + "gaps" + " " * 17,
]


def words(num_words: int, seed: int, language: str = "aa") -> list[str]:
    """Generate seeded random words in a synthetic language."""
    rng = random.Random(f"{language}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, language: str = "aa") -> str:
    """Generate synthetic text with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1], k=num_words)
    return "".join(
        word + sep for word, sep in zip(words(num_words, seed, language), separators)
    ).rstrip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build edge-case, normal and very long documents, including duplicate texts, rows and ids, and null ids."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(20 + 9 * seed, seed) for seed in range(30)),
                generate_text(60_000, 99),
            ]
        )
    )
    duplicate = rows[-5]
    return [
        *rows,
        duplicate,
        (-7, duplicate[1]),
        (20, generate_text(70, 100)),
        (None, generate_text(80, 101)),
        (None, None),
    ]


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' output and intermediate columns, plus one that needs quoting."""
    names = "size shard slot start load score kept accepted margin block bucket id ids n_words node document rank draw"
    extra_columns = [f"'extra' AS {name}" for name in names.split()]
    return documents.selectExpr(
        "*", *extra_columns, "array(1) AS `odd.name`", "CAST(NULL AS INT) AS N_Tokens"
    )
