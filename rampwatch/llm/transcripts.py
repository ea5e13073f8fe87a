"""Parse raw chat logs into canonical turns.

Speaker markers vary between logs or may be absent, and a line that looks like a marker may be content.
A hidden Markov model resolves the ambiguity: each line's state encodes its role and whether it starts a turn,
and emits the speaker name and other line features. Parameters are estimated from counts over labelled logs.
Feature extraction, turn assembly and rendering are Spark expressions; only Viterbi decoding runs in NumPy.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc

from rampwatch.functions.literals import array, text
from rampwatch.llm.common.arrays import to_list_array, lengths_to_bounds
from rampwatch.llm.common.workers import ship_library, unique_temp_name
from rampwatch.operators.frames import with_columns, select_columns, aggregate_by
from rampwatch.session import checkpoint

# Line kinds: continues a turn, starts a turn without a marker, or starts a turn with a marker.
CONTINUED, BARE, MARKED = KINDS = "continued", "bare", "marked"
UNKNOWN_ROLE = "unknown"

# Matches "Name:", "### Name:", "**Name:**", "[name]", "<name>" or "<|name|>", after an optional timestamp.
_SPEAKER_MARKER_PATTERN = text(
    r"^(?:\[\d{1,2}:\d\d(?::\d\d)?\] )?(#{1,4} |\*\*|\[|<\|?|)(\p{L}[\p{L}\d_-]{0,23})(:\*\*|\*\*:|\]:?|\|?>|:)(?: |$)"
)
_FEATURE_COUNT = 5
_SMOOTHING = 0.1


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities by state. State ``3 * r + k`` has role ``roles[r]`` and kind ``KINDS[k]``."""

    roles: list[str]
    transitions: (
        np.ndarray
    )  # one row per source state; the last row is the initial distribution
    observations: list[str]
    emissions: (
        np.ndarray
    )  # one row per observation, then one out-of-vocabulary row per feature

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_observations: int = 4096, max_roles: int = 16
    ) -> "TranscriptModel":
        """Fit the model on all logs in ``transcript``, whose ``labels`` give each line's ``role`` and ``kind``.

        Feature values that occur once, or are not among the ``max_observations`` most frequent, share
        an out-of-vocabulary bucket that also covers unseen values. Unlabelled lines are skipped.
        """
        line_expr = (
            "struct(own, get(labels, at) AS label, get(labels, at - 1) AS prior)"
        )
        lines_df = _extract_line_features(labelled_df, "lines", "seen").selectExpr(
            f"posexplode(transform(seen, (own, at) -> {line_expr}))"
        )
        lines_df = lines_df.selectExpr("pos", "col.*").filter("label.role IS NOT NULL")
        roles = sorted(
            row[0]
            for row in lines_df.select("label.role").distinct().take(max_roles + 1)
        ) or [UNKNOWN_ROLE]
        if len(roles) > max_roles:
            raise ValueError(f"The labels name more than {max_roles} roles.")
        num_states = len(roles) * len(KINDS)

        def build_state_expr(label_col: str) -> str:
            state_names = array(
                text(f"{role} {kind}") for role in roles for kind in KINDS
            )
            return f"array_position({state_names}, concat({label_col}.role, ' ', {label_col}.kind)) - 1"

        lines_df = with_columns(
            lines_df,
            state=build_state_expr("label"),
            source=f"IF(pos = 0, {num_states}, {build_state_expr('prior')})",
        )
        lines_df = lines_df.filter("state >= 0")
        transition_counts = np.full((num_states + 1, num_states), _SMOOTHING)
        for row in aggregate_by(
            lines_df.filter("source >= 0"), ["source", "state"], lines="count(*)"
        ).collect():
            transition_counts[row.source, row.state] += row.lines
        role_ids, kind_ids = np.divmod(np.arange(num_states + 1), len(KINDS))
        transition_counts *= (kind_ids[:num_states] != KINDS.index(CONTINUED)) | (
            role_ids[:, None] == role_ids[:num_states]
        )
        with np.errstate(divide="ignore"):
            transitions = np.log(
                transition_counts / transition_counts.sum(axis=1, keepdims=True)
            )
        return cls(
            roles, transitions, *_fit_emissions(lines_df, num_states, max_observations)
        )


def parse_transcripts(logs: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add ``turns``, with the ``role`` and ``text`` of each turn on the most likely state path for ``transcript``.

    Markers and surrounding whitespace are stripped and line endings are normalised to LF; everything else
    is preserved. Null or blank logs have no turns, and long logs are never truncated. Ties go to the lowest
    state index, so a model fitted on no data parses each log as one turn with role ``unknown``. Each row
    is parsed independently, regardless of its other columns.
    """
    ship_library(logs.sparkSession)
    lines_col, features_col, path_col, turn_starts_col = (
        unique_temp_name() for _ in range(4)
    )

    @arrow_udf("array<int>")
    def decode_states(observations: pa.Array) -> pa.Array:
        return _viterbi(model, observations)

    decoded_df = _extract_line_features(logs, lines_col, features_col).withColumn(
        path_col, decode_states.asNondeterministic()(features_col)
    )
    turn_start_expr = f"IF(state % {len(KINDS)} != {KINDS.index(CONTINUED)}, at, NULL)"
    decoded_df = with_columns(
        decoded_df,
        **{
            turn_starts_col: f"array_compact(transform({path_col}, (state, at) -> {turn_start_expr}))"
        },
    )
    text_expr = rf"array_join(slice({lines_col}, at + 1, coalesce(get({turn_starts_col}, turn + 1), size({lines_col})) - at), '\n')"
    marker_expr = f"IF({path_col}[at] % {len(KINDS)} = {KINDS.index(MARKED)}, regexp_extract({lines_col}[at], {_SPEAKER_MARKER_PATTERN}, 0), '')"
    role_expr = f"{array(map(text, model.roles))}[{path_col}[at] DIV {len(KINDS)}]"
    turn_expr = rf"named_struct('role', {role_expr}, 'text', btrim(substring({text_expr}, length({marker_expr}) + 1), ' \t\n'))"
    turns_expr = rf"array_compact(transform({turn_starts_col}, (at, turn) -> IF({text_expr} RLIKE '\\S', {turn_expr}, NULL)))"
    return with_columns(decoded_df, turns=turns_expr).drop(
        lines_col, features_col, path_col, turn_starts_col
    )


def render_turns(parsed_df: DataFrame) -> DataFrame:
    """Add ``chat``, the ``turns`` rendered as ChatML, or an empty string if there are none.

    Delimiters inside a turn are escaped with a space, so that a speaker cannot inject another speaker's turn.
    """
    escaped_text_expr = (
        r"regexp_replace(coalesce(turn.text, ''), '<(?=\\|im_(?:start|end)\\|>)', '< ')"
    )
    turn_expr = rf"concat('<|im_start|>', coalesce(turn.role, '{UNKNOWN_ROLE}'), '\n', {escaped_text_expr}, '<|im_end|>\n')"
    return with_columns(
        parsed_df, chat=f"concat_ws('', transform(turns, turn -> {turn_expr}))"
    )


def _extract_line_features(
    logs: DataFrame, lines_col: str, features_col: str
) -> DataFrame:
    """Split each log into ``lines_col`` and add ``features_col``: per line, one string per feature, prefixed by its index."""
    markers_col = unique_temp_name()
    style_col = unique_temp_name()
    split_expr = r"IF(transcript RLIKE '\\S', split(transcript, '\r\n|\r|\n'), array())"
    speaker_expr, punctuation_expr = (
        f"regexp_replace(found, {_SPEAKER_MARKER_PATTERN}, '{groups}')"
        for groups in ("$2", "$1$3")
    )
    matches_expr = f"transform({lines_col}, line -> regexp_extract(line, {_SPEAKER_MARKER_PATTERN}, 0))"
    marker_expr = f"{markers_col}[at]"
    prev_line_expr = f"rtrim(get({lines_col}, at - 1))"
    feature_exprs = (
        f"{marker_expr}.speaker",
        # A log uses a single marker style, so a marker in a different style is probably content.
        f"CASE WHEN {style_col} IS NULL THEN 'unmarked log' WHEN {marker_expr}.shape = '' THEN 'none' "
        f"WHEN {marker_expr}.shape = {style_col} THEN 'usual' ELSE 'unusual' END",
        f"CASE WHEN trim(line) = '' THEN 'blank' WHEN at = 0 THEN 'first' WHEN {prev_line_expr} = '' THEN 'after blank' "
        f"WHEN right({prev_line_expr}, 1) IN ('?', ':', '.', '!') THEN right({prev_line_expr}, 1) ELSE 'after text' END",
        "CAST(ceil(log2(length(line) + 1)) AS STRING)",
        r"translate(regexp_extract(line, '^[ \\t>`*0-9-]', 0), '123456789', '000000000')",
    )
    observations_expr = array(
        f"concat('{index}', {expr})" for index, expr in enumerate(feature_exprs)
    )
    column_exprs = {
        lines_col: split_expr,
        markers_col: f"transform({matches_expr}, found -> named_struct('speaker', lower({speaker_expr}), 'shape', {punctuation_expr}))",
        style_col: f"get(filter({markers_col}.shape, shape -> shape != ''), 0)",
        features_col: f"transform({lines_col}, (line, at) -> {observations_expr})",
    }
    for column, expr in column_exprs.items():
        logs = with_columns(logs, **{column: expr})
    return logs.drop(markers_col, style_col)


def _fit_emissions(
    lines_df: DataFrame, num_states: int, max_observations: int
) -> tuple[list[str], np.ndarray]:
    state_counts_expr = array(
        f"count_if(state = {state})" for state in range(num_states)
    )
    observations_df = select_columns(lines_df, "state", observation="explode(own)")
    counts_df = checkpoint(
        aggregate_by(
            observations_df,
            ["observation"],
            lines="count(*)",
            by_state=state_counts_expr,
        )
    )
    frequent_rows = (
        counts_df.filter("lines > 1")
        .orderBy(desc("lines"), "observation")
        .take(max_observations)
    )
    state_totals_df = aggregate_by(
        counts_df,
        lines=array(
            f"coalesce(sum(by_state[{state}]), 0)" for state in range(num_states)
        ),
    )

    # Every line emits one value per feature, so the out-of-vocabulary count is the total minus the frequent counts.
    counts = np.tile(
        np.array(state_totals_df.first().lines) / _FEATURE_COUNT,
        (len(frequent_rows) + _FEATURE_COUNT, 1),
    )
    feature_ids = np.array(
        [*(int(row.observation[0]) for row in frequent_rows), *range(_FEATURE_COUNT)]
    )
    for index, row in enumerate(frequent_rows):
        counts[index] = row.by_state
        counts[len(frequent_rows) + feature_ids[index]] -= row.by_state
    counts += _SMOOTHING
    totals = np.stack(
        [
            counts[feature_ids == feature].sum(axis=0)
            for feature in range(_FEATURE_COUNT)
        ]
    )
    return [row.observation for row in frequent_rows], np.log(
        counts / totals[feature_ids]
    )


def _viterbi(model: TranscriptModel, observations: pa.ListArray) -> pa.ListArray:
    """Return the most likely state path for each log. Each step is vectorised over all logs with lines remaining."""
    lengths = observations.value_lengths().to_numpy()
    bounds = lengths_to_bounds(lengths)
    vocab_indices = pc.index_in(
        observations.flatten().flatten(), pa.array(model.observations, pa.string())
    )
    codes = vocab_indices.fill_null(-1).to_numpy().reshape(-1, _FEATURE_COUNT)
    codes = np.where(
        codes < 0, len(model.observations) + np.arange(_FEATURE_COUNT), codes
    )

    longest_first = np.argsort(-lengths)
    starts = bounds[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    backpointers = np.zeros((bounds[-1], model.transitions.shape[1]), dtype=np.int16)
    best_scores = np.tile(model.transitions[-1], (len(lengths), 1))
    for step, num_active in enumerate(active_counts):
        line_indices = starts[:num_active] + step
        if step:
            candidate_scores = (
                best_scores[:num_active, :, None] + model.transitions[:-1]
            )
            backpointers[line_indices], best_scores[:num_active] = (
                candidate_scores.argmax(axis=1),
                candidate_scores.max(axis=1),
            )
        best_scores[:num_active] += model.emissions[codes[line_indices]].sum(axis=1)

    path = np.empty(bounds[-1], dtype=np.int32)
    states = best_scores.argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts))):
        line_indices = starts[:num_active] + step
        path[line_indices] = states[:num_active]
        states[:num_active] = backpointers[line_indices, states[:num_active]]
    return to_list_array(path, bounds)
