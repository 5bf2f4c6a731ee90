"""Format conversations as training windows within a token budget, using only Spark SQL.

Cumulative token counts split a conversation into spans of whole turns. Each window starts with the
system turn and the turns just before its span. Only assistant turns in the span are loss targets.

Texts are shuffled once, partitioned by *section*: ``SECTION_TURNS`` consecutive turn numbers of one
conversation. Spans never cross sections, so long conversations are distributed across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.llm import chat_template, documents
from basketloom.llm.distribution import materialize_to_storage

SECTION_TURNS = 256
# Approximate token: up to four letters, up to three digits, a newline or any other non-whitespace.
TOKEN_PATTERN = r"\p{L}{1,4}|\p{N}{1,3}|\n|\S"
MARKER_TOKENS = 2
_UNNUMBERED_SECTION = 2**63 - 1


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 256,
    tokens: Column | None = None,
) -> DataFrame:
    """Build one row per training window from ``turns`` (``conv_id, turn, role, text``).

    * ``conv_id, first_turn``: the conversation and the number of turns covered by earlier windows.
    * ``text, n_tokens``: the formatted window and its token count. Turns are never truncated or
      dropped, so ``over_budget`` is set only if the system turn plus one other turn do not fit.
    * ``n_repeated``: the number of leading turns repeated from earlier windows: the conversation's
      initial system turn, if any, and up to ``history_turns`` turns within ``history_tokens``.
    * ``loss_spans``: half-open code point ranges, one per assistant text that is not repeated.
    * ``whole``: whether the window contains the entire conversation.

    ``tokens`` supplies each text's token count, such as a precomputed exact count, and defaults to
    an estimate. Turns are ordered by number (nulls last), then role and text. Null roles and texts
    become empty strings, duplicate rows are separate turns, and a null ``conv_id`` is a valid id.
    """
    if min(history_turns, history_tokens) < 0 or budget <= history_tokens:
        raise ValueError(
            "history must not be negative, and must leave room in the budget"
        )
    tokens = F.regexp_count("text", F.lit(TOKEN_PATTERN)) if tokens is None else tokens
    section_number = F.coalesce(
        F.expr(f"bigint(turn) div {SECTION_TURNS}"), F.lit(_UNNUMBERED_SECTION)
    )
    prepared_turns = turns.select(
        F.struct("conv_id", section_number.alias("number")).alias("section"),
        F.col("turn").cast("long"),
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        documents.unicode_text(),
        (F.greatest(tokens.cast("long"), F.lit(0)) + MARKER_TOKENS).alias("tokens"),
    )
    spans = _build_spans(
        _with_context(prepared_turns, history_turns),
        budget,
        history_turns,
        history_tokens,
    )
    return _assemble_windows(spans, budget, history_tokens)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from windows to verify that nothing was lost or added.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing needs the conversation
    in one row, so only single-window conversations are hashed before the shuffle.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    targets = F.transform(
        "loss_spans",
        lambda span: chat_template.unescape(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        ),
    )
    parsed = chat_template.parse_turns(F.col("text"))
    contents = windows.withColumn(
        "turns", F.filter(parsed, lambda _, i: i >= F.col("n_repeated"))
    ).withColumns(
        {"dialogue": F.array_join(lines, ""), "loss": F.array_join(targets, "")}
    )

    def compute_digest(column: str) -> Column:
        part = (
            F.when(F.col("whole"), F.sha2(column, 256))
            .otherwise(F.col(column))
            .alias("part")
        )
        parts = F.sort_array(F.collect_list(F.struct("first_turn", part)))
        joined = F.array_join(parts["part"], "")
        return F.when(F.max("whole"), joined).otherwise(F.sha2(joined, 256))

    return contents.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest("dialogue").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        compute_digest("loss").alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_windows"),
        F.max("n_tokens").alias("longest_window"),
    )


def _section_window():
    return Window.partitionBy("section").orderBy(
        F.asc_nulls_last("turn"), "role", "text", "tokens"
    )


def _with_context(turns: DataFrame, history_turns: int) -> DataFrame:
    """Replicate system and history turns into the sections that need them as context.

    Adds ``before``, the number of turns in earlier sections (null for single-section
    conversations), and ``carried``, which is non-null on replicated rows.
    """
    conv_window = Window.partitionBy("section.conv_id")
    ordered_window = conv_window.orderBy("section.number")
    sections = materialize_to_storage(
        turns.groupBy("section")
        .count()
        .select(
            "section",
            "count",
            (F.sum("count").over(ordered_window) - F.col("count")).alias("before"),
            F.lead("section").over(ordered_window).alias("next"),
        )
        .filter((F.col("before") > 0) | F.col("next").isNotNull())
    )
    non_final_sections = sections.filter(F.col("next").isNotNull())
    row_number = F.row_number().over(_section_window())
    is_system = (F.col("before") + F.col("place") == 1) & (F.col("role") == "system")
    candidates = turns.join(non_final_sections, "section").withColumn(
        "place", row_number
    )
    history = candidates.filter(
        (F.col("place") > F.col("count") - history_turns) & ~is_system
    )
    system = (
        candidates.filter(is_system)
        .select("section.conv_id", *turns.columns[1:])
        .withColumn("conv_id", F.struct("conv_id"))
        .join(
            non_final_sections.select(
                F.struct("section.conv_id").alias("conv_id"), "next"
            ),
            "conv_id",
        )
    )
    combined = turns.withColumn("carried", F.lit(None).cast("string"))
    for kind, context_turns in (("history", history), ("system", system)):
        combined = combined.union(
            context_turns.select("next", *turns.columns[1:], F.lit(kind))
        )
    return combined.join(sections.select("section", "before"), "section", "left")


def _build_spans(
    turns: DataFrame, budget: int, history_turns: int, history_tokens: int
) -> DataFrame:
    """Group turns into spans by cumulative token count.

    Each row has the span's ``own`` turns, the ``system`` turn and ``earlier`` turns, latest first.
    """
    section_window = _section_window()
    running_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_offset = F.coalesce("before", F.lit(0))
    is_initial_system = (turn_offset + F.row_number().over(section_window) == 1) & (
        F.col("role") == "system"
    )
    turns = turns.withColumns(
        {
            "is_system": F.col("carried").eqNullSafe("system") | is_initial_system,
            "is_last": F.lead("section").over(section_window).isNull(),
            "rendered": chat_template.render_turn(F.col("role"), F.col("text")),
        }
    )
    is_system = F.col("is_system")
    is_original = F.col("carried").isNull()
    turn_struct = F.struct("rendered", "tokens")
    history_entry = F.when(~is_system, turn_struct)
    # Include one extra lag so the array has an element type even when history_turns is 0.
    previous_turns = [
        F.lag(history_entry, i + 1).over(section_window)
        for i in range(history_turns + 1)
    ]
    turns = turns.select(
        "section",
        "before",
        "is_last",
        "is_system",
        "carried",
        F.when(
            ~is_system, turn_struct.withField("target", F.col("role") == "assistant")
        ).alias("own"),
        (turn_offset + F.count_if(is_original).over(running_window) - 1).alias(
            "position"
        ),
        F.sum(F.when(is_original & ~is_system, F.col("tokens")))
        .over(running_window)
        .alias("reached"),
        F.first(F.when(is_system, turn_struct)).over(running_window).alias("system"),
        F.slice(F.array(*previous_turns), 1, history_turns).alias("earlier"),
    ).filter(is_original & (~is_system | F.col("is_last")))

    # Bucket each turn by the cumulative token count at its end. The first bucket gets the full
    # capacity, while later ones leave space for history. One token is reserved for BOS.
    capacity = budget - 1 - F.coalesce("system.tokens", F.lit(0))
    stride = F.greatest(capacity - history_tokens, F.ceil(capacity / 2), F.lit(1))
    bucket = F.ceil(F.greatest(F.col("reached") - capacity, F.lit(0)) / stride)
    # A turn that starts well before its bucket would overflow it, so it gets its own span.
    bucket_window = Window.partitionBy("section", "stretch")
    exceeds_capacity = F.sum("own.tokens").over(bucket_window) > capacity
    needs_own_span = exceeds_capacity & (
        F.col("position") == F.min("position").over(bucket_window)
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "own")))
    return (
        turns.withColumn("stretch", bucket)
        .withColumn("alone", needs_own_span)
        .groupBy("section", "stretch", "alone")
        .agg(
            F.array_compact(sorted_turns["own"]).alias("own"),
            F.min("position").alias("position"),
            F.first("system").alias("system"),
            F.min_by("earlier", "position").alias("earlier"),
            F.max(F.col("is_last") & F.col("before").isNull()).alias("closes"),
            F.max(turn_offset == 0).alias("in_first_section"),
        )
    )


def _assemble_windows(spans: DataFrame, budget: int, history_tokens: int) -> DataFrame:
    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

    system = F.array_compact(F.array("system"))
    required_tokens = 1 + sum_array(system["tokens"]) + sum_array(F.col("own.tokens"))
    history_budget = F.least(budget - F.col("fixed"), F.lit(history_tokens))
    previous_turns = F.array_compact("earlier")
    history = F.filter(
        previous_turns,
        lambda _, i: sum_array(F.slice(previous_turns["tokens"], 1, i + 1))
        <= history_budget,
    )
    is_first_window = F.col("in_first_section") & (F.col("position") <= F.size(system))
    spans = spans.withColumns(
        {"fixed": required_tokens, "opens": is_first_window}
    ).withColumn("context", F.concat(system, F.reverse(history)))

    prefix = F.concat(F.lit(chat_template.BEGIN), F.array_join("context.rendered", ""))
    eos_length = len(chat_template.MARKERS["assistant"][1])

    def add_loss_span(acc: Column, turn: Column) -> Column:
        end = acc["at"] + F.length(turn["rendered"])
        span = F.struct(acc["at"].alias("start"), (end - eos_length).alias("end"))
        updated_spans = F.when(turn["target"], F.array_append(acc["spans"], span))
        return F.struct(
            end.alias("at"), updated_spans.otherwise(acc["spans"]).alias("spans")
        )

    initial_acc = F.struct(
        F.length(prefix).alias("at"),
        F.array().cast(documents.SPANS_TYPE).alias("spans"),
    )
    return spans.select(
        "section.conv_id",
        F.when(F.col("opens"), 0).otherwise(F.col("position")).alias("first_turn"),
        F.concat(prefix, F.array_join("own.rendered", "")).alias("text"),
        (1 + sum_array(F.col("context.tokens")) + sum_array(F.col("own.tokens"))).alias(
            "n_tokens"
        ),
        F.when(F.col("opens"), 0).otherwise(F.size("context")).alias("n_repeated"),
        F.aggregate("own", initial_acc, add_loss_span, lambda acc: acc["spans"]).alias(
            "loss_spans"
        ),
        (F.col("opens") & F.col("closes")).alias("whole"),
    ).withColumn("over_budget", F.col("n_tokens") > budget)
