"""Conversation threading for messages that reference each other only by quoting, as on mailing lists and forums.

A line's quote level is its number of leading `>` markers. A message's own text is at level 0, its parent's at
level 1, and so on. Passages are hashed ignoring case, punctuation and line breaks, so re-wrapped quotes still match.
Paragraphs and sentences are matched first. Only replies that still have no parent fall back to the more expensive
searches: word shingles for trimmed quotes, and then nested quotes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    map_from_entries,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from greenledger.llm.columns import evaluate_once, text_or_empty
from greenledger.llm.scans import prefix_scan
from greenledger.llm.sifting import split_by_key_bitmap
from greenledger.operators.ranking import cumulative_counts
from greenledger.sources.workspace import Scratch, materialize

# A sentence with fewer letters and digits than this is matched only if at most MAX_RARE_OCCURRENCES messages have it.
SHORT_SENTENCE_CHARS = 20
MAX_RARE_OCCURRENCES = 3
# Shingle size, in words, for matching quotes of partial sentences.
SHINGLE_WORDS = 4

_QUOTE_MARKS = r"^[\h>]*+"
_ATTRIBUTION = r"(?iu)\b(?:wrote|writes|said|schrieb|a écrit|escribió)\h*:\h*$"
_SENTENCE_TERMINATORS = ".!?。！？"


def link_conversations(
    messages: DataFrame,
    key: str = "message_id",
    sent: str = "sent_at",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return each message with its parent, its position in the conversation, and its `text` stripped of quotes.

    A quoted passage matches the latest earlier message that contains it as unquoted text. The `parent_id` comes from
    the lowest quote level with a match, so a reply to a missing message is linked to the next ancestor. Within a level,
    prefer an original whose own quotes match the reply's nested quotes, then the most quoted, then the latest. A quote
    trimmed to partial sentences, or to short and rare ones, is accepted if at least half of it matches one message.

    `conversation_id` is the key of the thread's root message, `turn` is the reply depth, and `position` is the
    zero-based rank by turn, timestamp and key. Timestamp ties are broken by key, and null timestamps sort first. Null
    text is treated as empty. Rows are deduplicated by key, keeping the earliest. A row with a null key is not linked
    and has no conversation or position. Texts are never truncated, empty input produces an empty result, and other
    columns are dropped.
    """
    df = messages.select(key, sent, role, text_or_empty(text)).toDF(
        "message_id", "sent_at", "role", "text"
    )
    fallback_key = when(isnull("message_id"), xxhash64("sent_at", "role", "text"))
    earliest = F.min(
        struct("sent_at", "role", "text", "passages", "lowest", "quoted")
    ).alias("first")
    parsed = materialize(
        _parse_messages(df)
        .groupBy("message_id", fallback_key)
        .agg(earliest)
        .select("message_id", "first.*")
    )
    keyed = parsed.filter(col("message_id").isNotNull())
    with Scratch() as scratch:
        positions = _assign_thread_positions(
            keyed, _resolve_thread_roots(_find_parents(keyed, scratch), scratch)
        )
    turn = coalesce("turn", lit(0)).alias("turn")
    return parsed.join(positions, "message_id", "left").select(
        "conversation_id",
        "position",
        turn,
        "message_id",
        "parent_id",
        "sent_at",
        "role",
        "text",
    )


def _parse_messages(df: DataFrame) -> DataFrame:
    """Strip quotes from `text`. Add hashed `passages`, the `lowest` quote level and the text `quoted` at that level."""
    annotated, lines, starts, paragraphs = map(
        col, ("marked", "lines", "starts", "paragraphs")
    )

    def annotate_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_MARKS, 0), lit(">"))
        return struct(
            line.alias("line"),
            level.alias("level"),
            line.rlike(f"{_QUOTE_MARKS}$").alias("blank"),
        )

    def is_attribution(line: Column, index: Column) -> Column:
        next_line = get(annotated, index + 1)
        following = when(next_line["blank"], get(annotated, index + 2)).otherwise(
            next_line
        )
        return (following["level"] > line["level"]).eqNullSafe(True) & line[
            "line"
        ].rlike(_ATTRIBUTION)

    def is_paragraph_start(index: Column) -> Column:
        previous = get(lines, index - 1)
        current = get(lines, index)
        return ~(
            (previous["level"] == current["level"]) & ~previous["blank"]
        ).eqNullSafe(True)

    def build_paragraph(start: Column, index: Column) -> Column:
        block = F.slice(lines, start + 1, get(starts, index + 1) - start)
        raw_text = array_join(block["line"], " ")
        sentences = _normalized_sentences(block["line"])
        return struct(
            block[0]["level"].alias("level"),
            raw_text.alias("written"),
            sentences.alias("sentences"),
        )

    non_empty = F.filter(
        transform(starts, build_paragraph),
        lambda para: _concat_text(para["sentences"]) != "",
    )
    unquoted_text = array_join(
        F.filter(lines, lambda line: line["level"] == 0)["line"], "\n"
    )
    return (
        df.withColumn(
            "marked",
            evaluate_once(transform(split("text", r"\r\n?|\n"), annotate_line)),
        )
        .withColumn(
            "lines",
            evaluate_once(
                F.filter(annotated, lambda line, index: ~is_attribution(line, index))
            ),
        )
        .withColumn(
            "starts",
            evaluate_once(F.filter(sequence(lit(0), size(lines)), is_paragraph_start)),
        )
        .withColumn("paragraphs", evaluate_once(non_empty))
        .withColumn("contexts", evaluate_once(_hash_quote_levels(paragraphs)))
        .withColumn(
            "passages",
            array_distinct(flatten(transform(paragraphs, _extract_passages))),
        )
        .withColumn(
            "lowest", evaluate_once(array_min(array_remove(paragraphs["level"], 0)))
        )
        .withColumn(
            "quoted",
            F.filter(paragraphs, lambda para: para["level"] == col("lowest"))[
                "written"
            ],
        )
        .withColumn(
            "text", btrim(regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), lit("\n"))
        )
    )


def _normalized_sentences(lines: Column) -> Column:
    """Return each sentence's lowercase letters and digits. Removing spaces first avoids most regex matches."""
    unspaced = lower(replace(array_join(lines, ""), lit(" ")))
    return split(
        regexp_replace(unspaced, rf"[^a-z\p{{L}}\p{{N}}{_SENTENCE_TERMINATORS}]+", ""),
        f"[{_SENTENCE_TERMINATORS}]",
    )


def _concat_text(sentences: Column) -> Column:
    return array_join(sentences, "")


def _hash_quote_levels(paragraphs: Column) -> Column:
    """Map each quote level to a hash of all the text at that level."""

    def hash_level(level: Column) -> Column:
        level_paragraphs = F.filter(paragraphs, lambda para: para["level"] == level)
        return xxhash64(_concat_text(flatten(level_paragraphs["sentences"])))

    return map_from_entries(
        transform(
            array_distinct(paragraphs["level"]), lambda n: struct(n, hash_level(n))
        )
    )


def _extract_passages(paragraph: Column) -> Column:
    """Hash a paragraph with and without its nested quote context, plus each sentence to match trimmed quotes."""
    level = paragraph["level"]
    full_text = _concat_text(paragraph["sentences"])
    context = try_element_at(col("contexts"), level + 1)

    def build_passage(
        text: Column, *context_hashes: Column, min_chars: int = 0
    ) -> Column:
        return struct(
            xxhash64(text, *context_hashes).alias("hash"),
            level.alias("level"),
            length(text).alias("chars"),
            lit(bool(context_hashes)).alias("in_context"),
            (length(text) < min_chars).alias("short"),
        )

    sentences = array_remove(paragraph["sentences"], "")
    full_passages = array(
        build_passage(full_text),
        when(context.isNotNull(), build_passage(full_text, context)),
    )
    sentence_passages = transform(
        sentences,
        lambda sentence: build_passage(sentence, min_chars=SHORT_SENTENCE_CHARS),
    )
    return concat(array_compact(full_passages), sentence_passages)


def _find_parents(parsed: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the `parent_id` of each reply."""
    passages = _filter_passages(parsed, col("level") <= coalesce("lowest", lit(0)))
    parents = scratch.store(_choose_parents(_find_originals(passages, scratch)))
    has_quotes = col("lowest").isNotNull()
    has_nested_quotes = array_max("passages.level") > col("lowest")
    for matcher, is_eligible in (
        (_match_excerpts, has_quotes),
        (_match_nested_quotes, has_nested_quotes),
    ):
        keys = scratch.store(
            parsed.filter(is_eligible)
            .select("message_id")
            .join(parents, "message_id", "left_anti")
        )
        if not keys.isEmpty():
            orphans = (
                split_by_key_bitmap(parsed, keys, "message_id")[0]
                .join(keys, "message_id", "left_semi")
                .drop("text")
            )
            matches = matcher(parsed, scratch.store(orphans), scratch)
            parents = scratch.store(parents.unionByName(_choose_parents(matches)))
    return parents


def _filter_passages(
    messages: DataFrame, condition: Column, short: bool = False
) -> DataFrame:
    passages = messages.select("sent_at", "message_id", "lowest", inline("passages"))
    return passages.filter(condition & (col("short") == short)).drop("lowest", "short")


def _match_nested_quotes(
    parsed: DataFrame, orphans: DataFrame, scratch: Scratch
) -> DataFrame:
    nested_quotes = _filter_passages(orphans, col("level") > col("lowest"))
    sources = _filter_quoted_passages(
        nested_quotes, _filter_passages(parsed, col("level") == 0), scratch
    )
    return _find_originals(sources.union(nested_quotes), scratch)


def _match_excerpts(
    parsed: DataFrame, orphans: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find originals whose shingles and rare short sentences match at least half the letters of a quote."""
    level, lowest = col("level"), col("lowest")
    quoted = _shingle_passages(orphans, explode("quoted"), lowest).union(
        _filter_passages(orphans, level == lowest, short=True)
    )
    quoted = scratch.store(quoted)
    short = scratch.store(
        _filter_quoted_passages(
            quoted, _filter_passages(parsed, level == 0, short=True), scratch
        )
    )
    rare = short.join(
        scratch.store(
            short.groupBy("hash").count().filter(col("count") > MAX_RARE_OCCURRENCES)
        ),
        "hash",
        "anti",
    )
    shingles = scratch.store(
        _filter_quoted_passages(
            quoted, _shingle_passages(parsed, col("text"), lit(0)), scratch
        )
    )

    matches = _find_originals(quoted.unionByName(shingles).unionByName(rare), scratch)
    votes = matches.groupBy(
        "message_id",
        "level",
        col("original").dropFields("hash").alias("original"),
        "in_context",
    )
    lengths = orphans.select(
        "message_id", _count_letters(_words(array_join("quoted", " "))).alias("letters")
    )
    return (
        votes.agg(F.sum("chars").alias("chars"))
        .join(lengths, "message_id")
        .filter("2 * chars >= letters")
    )


def _shingle_passages(messages: DataFrame, text: Column, level: Column) -> DataFrame:
    """Return a text's word shingles as passages. `chars` covers the first word, or all words in the last shingle."""
    words = col("words")
    start = col("start")
    last_start = size("words") - SHINGLE_WORDS
    shingle = [words[start + offset] for offset in range(SHINGLE_WORDS)]
    chars = length(when(start == last_start, concat(*shingle)).otherwise(shingle[0]))
    return (
        messages.select(
            "sent_at", "message_id", level.alias("level"), text.alias("text")
        )
        .select(
            "sent_at",
            "message_id",
            "level",
            evaluate_once(_words(col("text"))).alias("words"),
        )
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .select("sent_at", "message_id", xxhash64(*shingle), "level", chars, lit(False))
        .toDF("sent_at", "message_id", "hash", "level", "chars", "in_context")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[a-z\p{L}\p{N}]+"), 0)


def _count_letters(words: Column) -> Column:
    return length(_concat_text(words))


def _filter_quoted_passages(
    quotes: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep the source passages whose hash appears in `quotes`."""
    hashes = scratch.store(quotes.select("hash").distinct())
    return (
        split_by_key_bitmap(sources, hashes, "hash")[0]
        .join(hashes, "hash", "left_semi")
        .select(*sources.columns)
    )


def _find_originals(passages: DataFrame, scratch: Scratch) -> DataFrame:
    """As-of join each quoted passage to its latest earlier `original`.

    Joining on the hash alone would pair every quote of a common phrase with every use of it. Instead, quotes and
    originals are range-partitioned and sorted together, and each quote takes the last original before it.
    """
    order = ["hash", "sent_at", "message_id", desc("level")]
    partitioned = scratch.store(
        passages.repartitionByRange(*order).withColumn("slice", spark_partition_id())
    )
    original = when(col("level") == 0, struct("hash", "sent_at", "message_id"))
    scanned = prefix_scan(
        partitioned, by=[], span="slice", order=order, maxima={"original": original}
    )
    return scanned.filter((col("level") > 0) & (col("original.hash") == col("hash")))


def _choose_parents(quotes: DataFrame) -> DataFrame:
    original = struct("original.sent_at", "original.message_id").alias("original")
    votes = quotes.groupBy("message_id", "level", original).agg(
        F.max("in_context"), F.sum("chars")
    )
    votes = votes.toDF("message_id", "level", "original", "in_context", "chars")
    priority = struct(-col("level"), "in_context", "chars", "original")
    return votes.groupBy("message_id").agg(
        max_by("original.message_id", priority).alias("parent_id")
    )


def _resolve_thread_roots(replies: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each reply's root (`start`) and depth (`turn`) by pointer doubling, in O(log(max depth)) passes.

    A parent is always earlier than its reply, so there are no cycles. Both sides of the join are
    materialized, which lets Spark split the skewed join key of a very large conversation.
    """
    initial_columns = {
        "start": col("parent_id"),
        "turn": lit(1).cast("long"),
        "arrived": lit(False),
    }
    paths = scratch.store(replies.withColumns(initial_columns))
    while not (unresolved := paths.filter(~col("arrived"))).isEmpty():
        ancestors = paths.select("message_id", "start", "turn", "arrived").toDF(
            "start", "further", "steps", "ends"
        )
        doubled = unresolved.join(ancestors, "start", "left").select(
            "message_id",
            "parent_id",
            coalesce("further", "start").alias("start"),
            (col("turn") + coalesce("steps", lit(0))).alias("turn"),
            coalesce("ends", lit(True)).alias("arrived"),
        )
        paths, previous_paths = (
            scratch.store(doubled.unionByName(paths.filter("arrived"))),
            paths,
        )
        scratch.free(previous_paths)
    return paths


def _assign_thread_positions(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each message's `conversation_id`, `position`, `turn` and `parent_id`, ranking without the text column."""
    threaded = messages.join(replies, "message_id", "left").withColumns(
        {
            "conversation_id": coalesce("start", "message_id"),
            "turn": coalesce("turn", lit(0)),
            "timed": col("sent_at").isNotNull(),
        }
    )
    ranked = cumulative_counts(
        threaded,
        ["turn", "timed", "sent_at", "message_id", "parent_id"],
        by=["conversation_id"],
    )
    return ranked.select(
        "message_id",
        "conversation_id",
        col("rows_before").alias("position"),
        "turn",
        "parent_id",
    )
