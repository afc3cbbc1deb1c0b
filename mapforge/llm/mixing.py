"""Mixing documents to target shares of tokens per domain, with soft domain membership.

A classifier trained on documents of known domain gives every document a probability for each domain, so
a text counts towards a domain as far as it looks like it. Each document then gets a rate, the expected
number of times it is drawn. The rates are nonnegative and minimize the squared gap between the expected
tokens of each domain and the target, by projected gradient steps from rate 1. A step needs only one sum
per domain over all documents; the rates stay distributed.

Everything runs as DataFrame operations and Spark ML inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapforge.session import checkpoint_dir

#: Hashed word features, and labelled documents of each domain that the classifier learns from.
FEATURES = 1 << 12
MOST_PER_DOMAIN = 2000
#: Length of a text's feature vector. It sets how soft membership is: a text as a whole weighs as much
#: as this many words that are all alike.
EVIDENCE = 20.0
#: Largest gap to a target share at which the steps end. Targets can be out of reach: the steps also end once
#: this many of them have not brought the gap down by a hundredth.
TOLERANCE = 1e-4
PATIENCE = 10


def _featured(docs: DataFrame) -> DataFrame:
    words = F.split(F.coalesce(F.col("text"), F.lit("")), "[ \t-\r]+")
    counted = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=FEATURES).transform(
        docs.withColumn("_words", F.array_remove(words, ""))
    )
    return Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(counted)


def memberships(docs: DataFrame, domain: str, domains: list[str]) -> DataFrame:
    """``doc_id, n_tokens, p``: words of each text and its probability for each of ``domains``.

    The labelled table is ``docs`` itself where column ``domain`` names one of them. Texts without words
    belong to each domain as much as its labelled documents do on average.
    """
    names = F.array(*[F.lit(d) for d in domains])
    known = docs.select("doc_id", "text", (F.array_position(names, F.col(domain)) - 1).cast("double").alias("y"))
    sample = None
    for y in range(len(domains)):
        own = known.filter(F.col("y") == y).select("doc_id", "y").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_PER_DOMAIN)
        sample = own if sample is None else sample.unionByName(own)
    sample = sample.checkpoint()
    present = [int(r.y) for r in sample.select("y").distinct().collect()]
    tokens = F.size("_words").cast("bigint").alias("n_tokens")
    if len(present) < 2:  # nothing to tell apart
        sure = F.array(*[F.lit(1.0 if i in present else 0.0 if present else 1 / len(domains)) for i in range(len(domains))])
        return _featured(docs.select("doc_id", "text")).select("doc_id", tokens, sure.alias("p"))
    learn = _featured(known.drop("y").join(F.broadcast(sample), "doc_id"))
    model = NaiveBayes(featuresCol="_unit", labelCol="y", predictionCol="_y", probabilityCol="_p", rawPredictionCol="_raw")
    fitted = model.fit(learn)
    from_raw = vector_to_array("_raw")
    prior = [float(x) for x in fitted.pi.toArray()]
    scores = F.transform(
        from_raw, lambda s, i: (s - F.element_at(F.array(*[F.lit(x) for x in prior]), i + 1)) * EVIDENCE
    )
    scored = fitted.transform(_featured(docs.select("doc_id", "text"))).select("doc_id", tokens, scores.alias("s"))
    powers = F.transform("s", lambda x: F.exp(x - F.array_max("s")))
    total = F.aggregate("e", F.lit(0.0), lambda a, x: a + x)
    p = [F.coalesce(F.get("e", F.lit(i)) / total, F.lit(0.0)).alias(f"p{i}") for i in range(len(domains))]
    return scored.withColumn("e", powers).select("doc_id", "n_tokens", F.array(*p).alias("p"))


def fit_rates(members: DataFrame, targets: list[float]) -> DataFrame:
    """Adds ``rate`` and ``gap`` to ``(doc_id, n_tokens, p)``.

    ``targets`` are the wanted shares of all tokens. The total stays that of the input. A domain without
    any tokens cannot be filled; the others then keep their own targets. ``gap`` is the largest distance of a
    fillable domain from its target that is left, as a share of all tokens; it is the same in every row.
    """
    k = len(targets)
    held = members.select("doc_id", "n_tokens", "p", *[F.col("p")[i].alias(f"_p{i}") for i in range(k)])
    tokens = [F.sum(F.col("n_tokens") * F.col(f"_p{i}")) for i in range(k)]
    start = [float(x or 0) for x in held.agg(*tokens).first()]
    total = sum(start)
    goal = [t * total / sum(targets) for t in targets]
    held = held.withColumn("rate", F.lit(1.0))
    sums, best, idle, step = start, float("inf"), 0, 0
    while total:
        gaps = [s - g for s, g in zip(sums, goal)]
        gap = max(abs(g) for s, g in zip(start, gaps) if s) / total
        idle = 0 if gap < 0.99 * best else idle + 1
        best = min(gap, best)
        if gap <= TOLERANCE or idle == PATIENCE:
            break
        # scaled by each domain's own size, so that small domains move as fast as large ones
        slope = sum((F.col(f"_p{i}") * (gaps[i] / start[i]) for i in range(k) if start[i]), F.lit(0.0))
        held = held.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - slope))
        step += 1
        if step % 8 == 0:
            held = held.checkpoint()
        sums = [float(x) for x in held.agg(*[F.sum(F.col("n_tokens") * F.col(f"_p{i}") * F.col("rate")) for i in range(k)]).first()]
    return held.select("doc_id", "n_tokens", "p", "rate", F.lit(gap if total else 0.0).alias("gap"))


def mixing_rates(docs: DataFrame, targets: dict[str, float], domain: str = "lang") -> DataFrame:
    """``doc_id, n_tokens, membership, rate, copies, gap`` for every document; ``doc_id`` must be unique.

    ``targets`` maps values of column ``domain`` to wanted shares of tokens. ``membership`` maps each of
    them to the document's probability. ``copies`` is the rate rounded up or down at random, by a hash of
    the id, with the rate as its mean. ``gap`` tells how far the mixture stays from the targets (see
    ``fit_rates``). NULL and empty texts have no tokens and do not change any total.
    """
    checkpoint_dir(docs.sparkSession)
    names = sorted(targets)
    members = memberships(docs, domain, names).checkpoint()
    fitted = fit_rates(members, [targets[n] for n in names])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return fitted.select(
        "doc_id",
        "n_tokens",
        F.map_from_arrays(F.array(*[F.lit(n) for n in names]), "p").alias("membership"),
        "rate",
        (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).alias("copies"),
        "gap",
    )


def mix(docs: DataFrame, targets: dict[str, float], domain: str = "lang") -> DataFrame:
    """Every document as many times as it is to be drawn, with its ``rate`` and the number of the ``copy``.

    Rows with a NULL ``doc_id`` stay as they are: rate 1.0 and one copy. ``doc_id`` must be unique otherwise.
    """
    rates = mixing_rates(docs, targets, domain).filter("doc_id is not null").select("doc_id", "rate", "copies")
    plain = docs.drop("rate", "copies", "copy")
    drawn = plain.join(rates, "doc_id", "left").fillna({"rate": 1.0, "copies": 1}).filter("copies > 0")
    return drawn.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).drop("copies")
