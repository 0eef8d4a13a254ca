"""Mixing sources to target weights, by budgets that flow down a tree.

Documents are leaves' stock in a tree such as domain, language and source. A budget of tokens
is dealt from the root to the leaves by weight. A child gets no more than its documents can
give, and its siblings share what it leaves; only what a whole branch lacks goes to the
branch's own siblings. Each leaf then takes whole epochs of its documents and, in a seeded
order of the next epoch, the longest prefix that fits the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidyfeed.llm.staging import read_table, small_side, staged

ROWS_PER_BUCKET = 20_000
BYTES_PER_TOKEN = 4
#: Texts from this many characters on are articles, shorter ones are notes.
ARTICLE_CHARS = 2_000
#: So many epochs that no leaf runs out.
ENDLESS = 1e9
DOMAIN_WEIGHTS = {"articles": 3.0, "notes": 1.0}
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def estimated_tokens(text: str = "text") -> Column:
    """About one token for four bytes; a null or empty text has none."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN)


def length_domain(text: str = "text") -> Column:
    return F.when(F.length(text) >= ARTICLE_CHARS, "articles").otherwise("notes")


def weight_of(value: Column, weights: Mapping[str, float]) -> Column:
    """A branch's weight; one that ``weights`` does not name counts 1."""
    return F.coalesce(*(F.when(value == name, F.lit(float(w))) for name, w in weights.items()), F.lit(1.0))


def dealt_budgets(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], total: float, max_epochs: float) -> DataFrame:
    """``leaves`` (the levels and tokens) with budget, the tokens that each leaf is to give.

    ``total`` is no more than all leaves can give. At every level a child is full if its parent's
    budget fills it even when all children that fill up later share by weight; the others share
    what is left.
    """
    capacity = F.col("tokens") * max_epochs
    dealt = leaves.withColumn("budget", F.lit(float(total)))
    for depth, (level, named) in enumerate(zip(levels, weights, strict=True)):
        parent = list(levels[:depth])
        children = dealt.groupBy(*parent, level).agg(F.sum(capacity).alias("capacity"), F.first("budget").alias("budget"))
        children = children.withColumn("weight", weight_of(F.col(level), named))
        fills_at = F.col("capacity") / F.col("weight")
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        in_order = siblings.orderBy(fills_at, level)
        before = F.sum("capacity").over(in_order) - F.col("capacity")
        sharing = F.sum("weight").over(siblings) - F.sum("weight").over(in_order) + F.col("weight")
        children = children.withColumn("full", before + fills_at * sharing <= F.col("budget"))
        taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
        part = F.when(F.col("full"), F.col("capacity")).otherwise((F.col("budget") - taken) * F.col("weight") / open_weight)
        children = children.select(*parent, level, part.cast("double").alias("budget"))
        dealt = dealt.drop("budget").join(children, [*parent, level])
    return dealt


def balanced_share(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], total: int) -> float:
    """The share of all ``total`` tokens that is not above its leaf's target weight; 1 if all leaves have theirs."""
    if not total:
        return 1.0
    wanted = dealt_budgets(leaves, levels, weights, total, ENDLESS)
    return wanted.agg(F.sum(F.least("tokens", "budget"))).first()[0] / total


def last_places(rows: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """``leaves`` with last, the highest draw that still fits into the leaf's last epoch; null if none does.

    Draws are counted in buckets first. Only the bucket in which the rest runs out is put in order,
    so no task sorts a leaf.
    """
    buckets = 1 + rows.count() // ROWS_PER_BUCKET
    drawn = rows.join(small_side(leaves.select("leaf", "epochs", "rest")), "leaf").withColumn("draw", draw("doc_id", seed))
    drawn = drawn.withColumn("bucket", F.floor((F.col("draw") / 2.0**63 + 1) / 2 * buckets))
    counts = drawn.groupBy("leaf", "rest", "bucket").agg(F.sum("tokens").alias("held"), F.max("draw").alias("highest"))
    in_leaf = Window.partitionBy("leaf").orderBy("bucket")
    counts = staged(counts.withColumn("start", F.sum("held").over(in_leaf) - F.col("held")), "mix")
    whole = counts.where("start + held <= rest").select("leaf", "highest")
    cut = counts.where("start <= rest and start + held > rest").select("leaf", "bucket", "start")
    order = Window.partitionBy("leaf").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    partly = (
        drawn.join(small_side(cut), ["leaf", "bucket"])
        .withColumn("end", F.col("start") + F.sum("tokens").over(order))
        .where("end <= rest")
        .select("leaf", F.col("draw").alias("highest"))
    )
    last = whole.unionByName(partly).groupBy("leaf").agg(F.max("highest").alias("last"))
    return leaves.join(last, "leaf", "left")


def draw(doc_id: str, seed: int) -> Column:
    """A document's place in the order of epoch ``epochs``."""
    return F.xxhash64(F.col(doc_id), F.lit(seed), F.col("epochs"))


def mixed_sources(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    share: float | None = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    epoch: str | None = "epoch",
) -> DataFrame:
    """``documents`` (doc_id, text, ...) in the mix that ``weights`` ask for, a row per epoch that takes a document.

    ``levels`` names the tree's levels from the root down and how to read them from a document;
    ``weights`` holds the weights of a level's branches (1 where none is given; above 0). The
    budget is ``share`` of all tokens, and no document is taken more than ``max_epochs`` times.
    Without a share, only as many tokens are given up as leaves hold above their target weights.
    The column ``epoch`` counts from 0 and replaces one of that name; None leaves it out. A null level
    is a branch of its own, repeated rows are taken together, texts without tokens cost nothing,
    and an empty table gives no rows.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    keys = [F.coalesce(value.cast("string"), F.lit("(none)")) for value in levels.values()]
    leaf = F.xxhash64(*keys)
    rows = staged(
        documents.select("doc_id", *(k.alias(n) for k, n in zip(keys, names, strict=True)), leaf.alias("leaf"), estimated_tokens().alias("tokens")),
        "mix",
    )
    leaves = staged(rows.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens")), "mix")
    stock = leaves.agg(F.sum("tokens")).first()[0] or 0
    named = [weights.get(level, {}) for level in levels]
    if share is None:
        share = balanced_share(leaves, names, named, stock)
    budgets = dealt_budgets(leaves, names, named, min(share, max_epochs) * stock, max_epochs)
    # The small term keeps a budget that equals whole epochs from falling just short of them.
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    planned = budgets.withColumn("epochs", epochs).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
    plan = staged(last_places(rows.select("doc_id", "leaf", "tokens"), staged(planned, "mix"), seed), "mix")
    packed = documents.select(F.struct(*documents.columns).alias("document"), leaf.alias("leaf"))
    placed = packed.join(small_side(plan.select("leaf", "epochs", "last")), "leaf")
    more = (F.col("epochs") < max_epochs) & F.coalesce(draw("document.doc_id", seed) <= F.col("last"), F.lit(False))
    times = F.col("epochs") + more.cast("int")
    taken = placed.where(times > 0).select("document", F.explode(F.sequence(F.lit(0), times - 1)).alias("number"))
    columns = [F.col("document")[name].alias(name) for name in documents.columns if name != epoch]
    return taken.select(*columns, *([F.col("number").alias(epoch)] if epoch else []))


def corpus_levels() -> dict[str, Column]:
    return {"domain": length_domain(), "lang": F.col("lang"), "source": F.col("source")}


CORPUS_WEIGHTS = {"domain": DOMAIN_WEIGHTS, "lang": LANGUAGE_WEIGHTS}


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training run of the corpus' own size reads, and in which epochs, up to four."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    mix = mixed_sources(documents, corpus_levels(), CORPUS_WEIGHTS, max_epochs=4)
    return mix.select("doc_id", "epoch", length_domain().alias("domain"), "lang", "source", estimated_tokens().alias("n_tokens"))
