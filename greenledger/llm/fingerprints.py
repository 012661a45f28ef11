"""Document fingerprints using improved consistent weighted sampling (weighted MinHash; Ioffe, 2010).

A document's terms are its words, weighted by term frequency. Each position of a fingerprint holds one sample of
those terms. Two documents match at a position with a probability equal to their generalised Jaccard similarity: the
sum of the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    expr,
    get,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from greenledger.llm.columns import evaluate_once, split_words

SAMPLES = 64
# Bytes stored per sample; different samples collide with probability 1/65,536.
SAMPLE_BYTES = 2
# Pruning threshold. Minimum hash value times word count is Exp(1), which exceeds this once in 500 million samples.
HOPELESS = 20


def fingerprint(
    docs: DataFrame,
    samples: int = SAMPLES,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    hopeless: float | None = HOPELESS,
) -> DataFrame:
    """Return the `keys` and a `fingerprint` of each full text, with two bytes per sample.

    Identical texts have the same fingerprint, as do all texts without words, including null. Duplicate rows are
    deduplicated, while different texts with the same key (null or not) each produce a row. Empty input gives an empty
    result, and other columns are dropped. Sampling happens map-side regardless of text length, so only one row per
    document is shuffled.

    Terms whose hash value is guaranteed to exceed `hopeless` divided by the word count are pruned. This makes one
    sample in exp(`hopeless`) incorrect; pass None to disable pruning.
    """
    doc_key = struct(struct(*keys).alias("keys"), xxhash64(text))
    terms = _count_terms(
        docs.select(evaluate_once(doc_key).alias("document"), col(text).alias("text"))
    )
    min_hashes = array(
        *(
            F.min(_weighted_minhash_value(sample_idx, hopeless))
            for sample_idx in range(samples)
        )
    )
    signatures = terms.groupBy("document").agg(min_hashes.alias("ranks"))
    # A rank is determined by the sampled term and step, so it can be hashed in place of that pair.
    hex_samples = transform(
        "ranks", lambda rank: F.right(F.hex(xxhash64(rank)), lit(2 * SAMPLE_BYTES))
    )
    return signatures.select(
        "document.keys.*", unhex(array_join(hex_samples, "")).alias("fingerprint")
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""

    def sample_matches(offset: Column) -> Column:
        return substring(left, offset, SAMPLE_BYTES) == substring(
            right, offset, SAMPLE_BYTES
        )

    offsets = sequence(lit(1), length(left), lit(SAMPLE_BYTES))
    return array_size(F.filter(offsets, sample_matches)) / array_size(offsets)


def _count_terms(docs: DataFrame) -> DataFrame:
    """Return one row per `document` and hashed `term`; `weight` is the term's run length in the sorted hashes."""
    sorted_hashes = sort_array(
        transform(split_words("text"), lambda word: xxhash64(word))
    )
    terms, ends = col("terms"), col("ends")
    positions = sequence(lit(1), greatest(size(terms), lit(1)))
    run_ends = F.filter(
        positions,
        lambda end: ~(get(terms, end - 1) == get(terms, end)).eqNullSafe(True),
    )
    weight = col("end") - coalesce(get(ends, col("run") - 1), lit(0))
    return (
        docs.select("document", evaluate_once(sorted_hashes).alias("terms"))
        .withColumn("ends", evaluate_once(run_ends))
        .select("*", posexplode(ends).alias("run", "end"))
        # A text without words gets the single placeholder term 0.
        .withColumn("term", coalesce(get(terms, col("end") - 1), lit(0)))
        .select(
            "document",
            "term",
            weight.cast("double").alias("weight"),
            size(terms).alias("words"),
        )
    )


def _weighted_minhash_value(sample_idx: int, hopeless: float | None) -> Column:
    """Compute one sample's hash value for a `term` with `weight` >= 1. The term with the minimum value is sampled.

    With r and c drawn from Gamma(2, 1) and b uniform, the step is t = floor(ln(weight) / r + b) and the value is
    c / exp(r * (t + 1 - b)). Here r = -ln(u1 * u2) and b = -ln(u1) / r, which is uniform and independent of r. The
    value simplifies to c * u2 * (u1 * u2) ** t, and the first two steps, which cover most terms, need no logarithm.
    The logarithm for c is only evaluated if its lower bound 1 - u3 * u4 is not enough to prune the term.
    """

    def uniform_sql(seed: int, shift: int) -> str:
        return f"((((xxhash64({seed}, term) >> {shift}) & {2**21 - 1}) + 0.5D) * {2.0**-21}D)"

    u1, u2, u3, u4 = uniform_sql(~sample_idx, 0), *(
        uniform_sql(sample_idx, shift) for shift in (0, 21, 42)
    )
    step_factor = f"({u1} * {u2})"
    decay = (
        f"{u2} * pow({step_factor}, floor(ln({u2} * weight) / -ln({step_factor})) + 1)"
    )
    for early_decay in (f"{u2} * {step_factor}", u2):
        decay = f"if({early_decay} * weight < 1, {early_decay}, {decay})"
    min_decay = f"if({u2} * weight < 1, {u2}, {step_factor} * least({u2}, 1 / weight))"
    is_candidate = (
        "true"
        if hopeless is None
        else f"(1 - {u3} * {u4}) * {min_decay} * words < {hopeless}"
    )
    return expr(f"if({is_candidate}, float(-ln({u3} * {u4}) * {decay}), NULL)")
