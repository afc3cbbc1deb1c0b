"""URL filter: fixed host and path rules, and association rules mined from the URLs that those decide.

A URL's tokens are the parts of its host and path and the names in its query. Spark's FP-growth finds
token combinations that are frequent among decided URLs, together with their verdict. Combinations that
point to one verdict reliably become rules. An inverted index holds each rule under one of its tokens;
a URL meets the rules under its own tokens, and those whose tokens it has in full decide together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapforge.session import checkpoint_dir


@dataclass(frozen=True)
class Rule:
    """Decides URLs of a host and its subdomains whose path begins as given; the longest rule wins."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: Share of decided URLs that a combination needs, and share of them with the same verdict.
SUPPORT = 0.01
CONFIDENCE = 0.8

_VERDICTS = ("allow", "block")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for NULL or without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, capitals, small), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits ``host`` and ``path``; NULL without one."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        fits = host & F.startswith("path", F.lit(rule.path))
        name, verdict = F.when(fits, rule.text).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _tokens(url: Column) -> Column:
    """Distinct tokens: host labels, path parts (numbers as one token) and names in the query."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    parts = F.concat(
        F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x)),
        F.transform(F.split("path", "[/._-]+"), lambda x: F.concat(F.lit("path:"), F.when(x.rlike("^[0-9]+$"), "number").otherwise(x))),
        F.transform(F.split(F.coalesce(query, F.lit("")), "&"), lambda x: F.concat(F.lit("query:"), F.split_part(x, F.lit("="), F.lit(1)))),
    )
    return F.array_distinct(F.filter(parts, lambda x: ~F.endswith(x, F.lit(":"))))


def _twins(decided: DataFrame, support: float) -> list[tuple[str, str]]:
    """``(longest, other)`` for frequent tokens that occur in exactly the same rows.

    Only so many tokens can be frequent as a URL has on average, divided by the support.
    """
    rows = decided.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").cast("decimal(38,0)").alias("row"))
    frequent = rows.groupBy("token").agg(F.count("*").alias("n"), F.sum("row").alias("rows")).filter(F.col("n") >= support * decided.count())
    groups = frequent.groupBy("n", "rows").agg(F.collect_list("token").alias("tokens")).filter(F.size("tokens") > 1)
    found = []
    for (tokens,) in groups.select("tokens").collect():
        lead, *others = sorted(tokens, key=lambda t: (-len(t), t))
        found += [(lead, other) for other in others]
    return found


def mine_rules(decided: DataFrame, support: float, confidence: float) -> DataFrame:
    """``rule_id, tokens, verdict, confidence`` from rows of ``(tokens, decision)``.

    Tokens that always occur together are mined as one; without that, 20 tokens shared by many URLs would make
    a million combinations. Each of them gives a rule of its own, while rules of several tokens name the longest.
    A rule whose tokens include those of another rule with the same verdict and at least the same confidence
    adds nothing and is left out.
    """
    twins = _twins(decided, support)
    spare = F.array(*[F.lit(other) for _, other in twins]).cast("array<string>")
    baskets = decided.select(F.array_append(F.array_except("tokens", spare), F.concat(F.lit("verdict:"), "decision")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = (
        model.associationRules.filter(F.startswith(F.col("consequent")[0], F.lit("verdict:")))
        .select(
            F.array_sort("antecedent").alias("tokens"),
            F.substring(F.col("consequent")[0], len("verdict:") + 1, 100).alias("verdict"),
            "confidence",
        )
        .checkpoint()
    )
    others = decided.sparkSession.createDataFrame(twins, "lead string, other string")
    same = rules.filter(F.size("tokens") == 1).join(others, F.col("tokens")[0] == F.col("lead"))
    rules = rules.unionByName(same.select(F.array("other").alias("tokens"), "verdict", "confidence"))
    rules = rules.withColumn("rule_id", F.xxhash64("tokens", "verdict"))
    # a rule is covered if a rule on fewer of its tokens does as well; both meet under a common token
    places = rules.select("rule_id", "tokens", "verdict", "confidence", F.explode("tokens").alias("token"))
    shorter = rules.select(
        F.col("tokens")[0].alias("token"), F.col("tokens").alias("fewer"), F.col("verdict").alias("v"), F.col("confidence").alias("c")
    )
    covered = places.join(shorter, "token").filter(
        (F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0)
        & (F.col("v") == F.col("verdict")) & (F.col("c") >= F.col("confidence"))
    )
    return rules.join(covered.select("rule_id").distinct(), "rule_id", "left_anti")


def judge_urls(pages: DataFrame, rules: list[Rule], support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``page_id, host, path, rule, verdict, confidence`` for every row of ``(page_id, url)``.

    A fixed rule decides first (``rule`` names it, confidence 1.0). Other URLs get the verdict with the
    higher total log odds among the mined rules that they match, and that rule's confidence; with none
    matching, or a tie, they are allowed with confidence 0.0. NULL and malformed URLs have empty parts and
    match nothing. ``page_id`` must be unique.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    name, verdict = matching_rule(rules)
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parts = parts.select("page_id", "host", "path", name.alias("rule"), verdict.alias("decision"), _tokens(F.col("url")).alias("tokens"))
    decided = parts.filter("decision is not null and size(tokens) > 0")
    mined = mine_rules(decided, support, confidence)
    # each rule is listed under its longest token, which few URLs share
    index = mined.select(
        F.array_max(F.transform("tokens", lambda x: F.struct(F.length(x).alias("n"), x.alias("t"))))["t"].alias("token"),
        F.col("tokens").alias("needed"), "verdict", "confidence",
    )
    # equal token sets are looked up once
    open_urls = parts.filter("decision is null and size(tokens) > 0").select(F.array_sort("tokens").alias("tokens")).distinct()
    met = (
        open_urls.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .filter(F.size(F.array_except("needed", "tokens")) == 0)
    )
    odds = F.log(F.col("confidence") / (1.001 - F.col("confidence")))
    sums = [F.sum(F.when(F.col("verdict") == v, odds).otherwise(0.0)).alias(v) for v in _VERDICTS]
    most = [F.max(F.when(F.col("verdict") == v, F.col("confidence"))).alias(f"{v}_most") for v in _VERDICTS]
    votes = met.groupBy("tokens").agg(*sums, *most)
    blocked = F.coalesce(F.col("block") > F.col("allow"), F.lit(False))
    return (
        parts.withColumn("tokens", F.array_sort("tokens"))
        .join(votes, "tokens", "left")
        .select(
            "page_id", "host", "path", "rule",
            F.coalesce("decision", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
            F.when(F.col("decision").isNotNull(), 1.0)
            .otherwise(F.coalesce(F.when(blocked, F.col("block_most")).otherwise(F.col("allow_most")), F.lit(0.0)))
            .alias("confidence"),
        )
    )
