"""Temperature-based mixing: reweight sources and sample a token budget in permuted blocks.

A source with fraction ``p`` of the tokens gets a weight proportional to ``p ** exponent``. Exponent
1 keeps the original distribution, and 0 weights all sources equally. The exponent is found by
bisection: it is lowered until the mix reaches the target entropy, or until the smallest source
would exceed the epoch limit.

A source's ``n`` documents are hashed into about ``sqrt(n)`` blocks, which are permuted for each
epoch. The source's budget is filled with whole epochs, then whole blocks, then single documents,
so it is missed by at most half a document. This gives one cutoff per source, which is joined to
each document. No task holds more than ``sqrt(n)`` of a source's rows, texts are shuffled only if
there are too many sources to broadcast, and no Python runs on the executors.

A null source is treated as its own source. A null text, or a null or negative count, counts as zero
tokens; such a document is sampled along with its block. Sources without tokens are excluded. Rows
with the same id and text are included or excluded together. Other columns pass through, except
those in ``ADDED_COLUMNS``, which are overwritten. Empty input produces empty output.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmart.llm.runtime import ROW, uniform_hash
from dialmart.operators.copies import SALT
from dialmart.operators.lookup import broadcast_if_small, lookup
from dialmart.schema import require_columns
from dialmart.scratch import Materialize, checkpoint, scratch_tables

ADDED_COLUMNS = ("n_tokens", "weight", "epoch", "block", "position")

# Each Spark job evaluates all candidate midpoints for this many bisection steps at once.
_HALVINGS_PER_JOB, _BISECTION_JOBS = 8, 4


class MixConfig(NamedTuple):
    """Sampling settings for source mixing.

    Attributes:
        budget_share: Token budget, as a multiple of the corpus token count.
        target_entropy: Target entropy of the weights, as a fraction of the uniform entropy.
        most_epochs: Maximum epochs for any source. Takes precedence over the target entropy.
    """

    budget_share: float = 0.8
    target_entropy: float = 0.99
    most_epochs: float = 4.0
    seed: int = 0


DEFAULT_MIX_CONFIG = MixConfig()


def word_count(text: Column | str = "text") -> Column:
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    config: MixConfig = DEFAULT_MIX_CONFIG,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document occurrence, with ``ADDED_COLUMNS`` appended.

    ``weight`` is the weight of the document's source. Sorting by ``position`` (0 to 1) keeps blocks
    contiguous and interleaves the sources evenly over the training run.

    Args:
        tokens: Token count of each document. Defaults to its word count.
    """
    if not 0 < config.budget_share <= config.most_epochs:
        raise ValueError("the budget must be above 0, and within the limit on epochs")
    token_count = word_count() if tokens is None else tokens
    rows = require_columns(docs, ["doc_id", "text", "source"]).select(
        F.struct(*map(docs.__getitem__, _passthrough_columns(docs))).alias(ROW),
        F.to_json(F.array("source")).alias("source"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias(SALT),
    )
    with scratch_tables(docs.sparkSession) as materialize:
        doc_sizes = materialize(rows.drop(ROW))
        aggregations = [F.count("*").alias("count"), F.sum("n_tokens").alias("tokens")]
        sources = materialize(doc_sizes.groupBy("source").agg(*aggregations))
        plan = checkpoint(
            _with_cutoffs(
                doc_sizes,
                materialize(compute_source_weights(sources, config)),
                config,
                materialize,
            )
        )

    epoch = F.col("epoch")
    last_epoch = F.col("last_epoch")
    sampled = (
        _assign_blocks(rows, plan)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("place", _block_sort_key(epoch, config))
        .where((epoch < last_epoch) | (F.struct("place", SALT) <= F.col("cut")))
    )
    total_epochs = last_epoch + F.zeroifnull("cut.place")
    positioned = sampled.withColumn(
        "position", F.try_divide(epoch + F.col("place"), total_epochs)
    )
    return positioned.select(f"{ROW}.*", *ADDED_COLUMNS)


def compute_source_weights(
    sources: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to materialized per-source ``tokens`` totals."""
    tokens = F.col("tokens")
    total_tokens = sources.agg(F.sum(tokens)).first()[0]
    exponent, norm = (
        _bisect_exponent(sources.where(tokens > 0), total_tokens, config)
        if total_tokens
        else (1.0, 1.0)
    )
    weight = F.when(tokens > 0, tokens**exponent / norm).otherwise(0.0)
    budget = F.round(weight * config.budget_share * (total_tokens or 0)).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _bisect_exponent(
    sources: DataFrame, total_tokens: int, config: MixConfig
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits, and its normalizer.

    The normalizer is ``sum(tokens ** exponent)``. Entropy and repetition both decrease as the
    exponent increases. If the original corpus already exceeds the target entropy, the exponent
    is 1.
    """
    tokens = F.col("tokens")
    exponent = F.col("exponent")
    num_steps = 2**_HALVINGS_PER_JOB
    raw_weight = tokens**exponent
    norm = F.sum(raw_weight)
    entropy = F.log(norm) - F.sum(raw_weight * F.log(raw_weight)) / norm
    epochs = config.budget_share * total_tokens * F.max(raw_weight / tokens) / norm
    is_feasible = (entropy <= config.target_entropy * F.log(F.count("*"))) & (
        epochs <= config.most_epochs
    )

    best, step_size = (1.0, float(total_tokens)), 1.0
    for _ in range(_BISECTION_JOBS):
        step_size /= num_steps
        min_feasible = (
            sources.select(
                tokens, F.explode(F.sequence(F.lit(1), F.lit(num_steps))).alias("step")
            )
            .withColumn("exponent", best[0] - F.col("step") * step_size)
            .where(exponent >= 0)
            .groupBy(exponent)
            .agg(norm.alias("norm"), is_feasible.alias("allowed"))
            .where("allowed")
            .orderBy(exponent)
            .first()
        )
        best = (min_feasible.exponent, min_feasible.norm) if min_feasible else best
    return best


def _with_cutoffs(
    doc_sizes: DataFrame,
    sources: DataFrame,
    config: MixConfig,
    materialize: Materialize,
) -> DataFrame:
    """Add each source's partial final epoch (``last_epoch``) and cutoff document (``cut``)."""
    tokens = F.col("tokens")
    budget = F.col("budget")
    remaining = F.col("left")
    plan = sources.select(
        "source",
        "count",
        "weight",
        F.when(tokens > 0, F.expr("budget div tokens")).cast("int").alias("last_epoch"),
        F.try_mod(budget, tokens).alias("left"),
    )
    block_assignments = _assign_blocks(doc_sizes, plan).withColumn(
        "place", _block_sort_key(F.col("last_epoch"), config)
    )

    def compute_remaining_budget(df: DataFrame, *order_cols: str) -> DataFrame:
        grouped = df.groupBy("source", "left", *order_cols).agg(
            F.sum("n_tokens").alias("tokens")
        )
        preceding_tokens = (
            F.sum(tokens).over(Window.partitionBy("source").orderBy(*order_cols))
            - tokens
        )
        return grouped.withColumn("left", remaining - preceding_tokens)

    last_blocks = materialize(
        compute_remaining_budget(block_assignments, "place").where(
            (remaining > 0) & (remaining <= tokens)
        )
    )
    last_block_docs = block_assignments.drop("left").join(
        broadcast_if_small(last_blocks), ["source", "place"]
    )
    # If no document in the last block fits, the salt is null and the cutoff sorts before them all.
    last_salt = F.max(F.when(2 * remaining >= tokens, F.col(SALT))).alias(SALT)
    doc_budgets = compute_remaining_budget(last_block_docs, "place", SALT)
    cutoffs = doc_budgets.groupBy("source", "place").agg(last_salt)
    return plan.join(
        cutoffs.select("source", F.struct("place", SALT).alias("cut")), "source", "left"
    )


def _assign_blocks(df: DataFrame, plan: DataFrame) -> DataFrame:
    joined = lookup(df, plan, "source", key_counts=plan)
    return joined.withColumn("block", F.pmod(SALT, F.ceil(F.sqrt("count"))))


def _block_sort_key(epoch: Column, config: MixConfig) -> Column:
    """Return a block's pseudorandom sort key within an epoch, in [0, 1)."""
    return uniform_hash(F.lit(config.seed), "source", epoch, "block")


def _passthrough_columns(docs: DataFrame) -> list[str]:
    columns = docs.drop(*ADDED_COLUMNS).columns
    return ["`" + name.replace("`", "``") + "`" for name in columns]
