"""Allow or block web addresses, by rules first and a learnt classifier otherwise.

A rule names a host and the start of a path.  It fits that host and its subdomains;
the longest fitting rule decides.  Addresses that no rule fits are judged by a
logistic regression on hashed character n-grams of host and path, trained from a
small labelled table.

Defined results: an address that is null or has no ``://`` has an empty host and
path, fits no rule and is judged on that.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import ascii_lower

HASHED_GRAMS = 1 << 14

# Rule texts (host, then path) and their verdicts.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Labelled addresses: advertising, spam, gambling and adult hosts are unwanted.
UNWANTED_URLS = (
    "http://ads-track.example.com/en/12",
    "https://ads-server.example.net/banner",
    "https://track-ads.example.org/fr/7",
    "http://click-ads.example.com/click?id=3",
    "http://spam-farm.example.com/en/40",
    "https://spam-links.example.net/es/81",
    "https://link-farm.example.org/seo",
    "http://free-bets.example.com/en/5",
    "https://free-casino.example.net/de/66",
    "https://best-bets.example.org/odds",
    "http://online-casino.example.com/bonus",
    "http://adult-x.example.com/en/9",
    "https://adult-cams.example.net/fr/31",
    "https://xxx-adult.example.org/video",
    "http://free-pills.example.com/buy",
    "https://cheap-pills.example.net/order",
)
WANTED_URLS = (
    "http://www.example.com/en/12",
    "https://blog.example.net/fr/7",
    "https://m.example.org/de/81.html",
    "http://news.example.com/es/40/",
    "https://www.library.example.net/en/5",
    "https://blog.garden.example.org/en/66",
    "http://m.weather.example.com/de/9",
    "https://history.example.net/en/31?page=2",
    "https://docs.example.org/guide",
    "http://www.school.example.com/fr/210",
    "https://recipes.example.net/es/77",
    "https://museum.example.org/en/304",
    "http://blog.thread.example.com/en/853/",
    "https://m.nation.example.net/en/25",
    "https://www.thinker.example.org/fr/128",
    "http://station.example.com/de/592",
    "https://other.example.net/en/676",
    "https://blog.the.example.net/de/414",
    "http://in.example.com/en/1",
    "https://research.example.org/papers",
    "https://city.example.net/es/963",
    "http://www.music.example.com/en/548",
    "https://forum.example.org/en/235.html",
    "",
)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: url and label, 1 for unwanted."""
    rows = [F.struct(F.lit(url).alias("url"), F.lit(1.0).alias("label")) for url in UNWANTED_URLS]
    rows += [F.struct(F.lit(url).alias("url"), F.lit(0.0).alias("label")) for url in WANTED_URLS]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    after = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*+)", 1)
    return ascii_lower(F.coalesce(after, F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Text of the longest rule that fits, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def _grams(host: Column, path: Column) -> Column:
    """Runs of 3 and 4 characters of the host, between marks, and of the path."""
    letters = F.split(F.concat(F.lit("^"), host, F.lit("$"), path), "")

    def runs(length: int) -> Column:
        last = F.size(letters) - length + 1
        return F.when(
            last >= 1,
            F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda at: F.array_join(F.slice(letters, at, length), "")),
        ).otherwise(F.array().cast("array<string>"))

    return F.concat(runs(3), runs(4))


def _with_parts(urls: DataFrame, url_column: str) -> DataFrame:
    parts = urls.withColumn("_host", url_host(F.col(url_column))).withColumn("_path", url_path(F.col(url_column)))
    return parts.withColumn("_grams", _grams(F.col("_host"), F.col("_path")))


def fit_url_classifier(labelled: DataFrame, url_column: str = "url", label_column: str = "label") -> PipelineModel:
    """Logistic regression on hashed n-grams of the labelled addresses."""
    grams = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=HASHED_GRAMS, binary=True)
    regression = LogisticRegression(
        featuresCol="_features", labelCol=label_column, probabilityCol="_probability", regParam=0.01, standardization=False
    )
    return Pipeline(stages=[grams, regression]).fit(_with_parts(labelled, url_column))


def judge_urls(urls: DataFrame, model: PipelineModel, rules: dict[str, str], url_column: str = "url") -> DataFrame:
    """The columns of ``urls`` and one more, ``judgement``: host, path, rule, unwanted and verdict.

    ``unwanted`` is the classifier's probability that the address is unwanted.
    """
    own = urls.select(F.col(url_column).alias("_url"), F.struct("*").alias("_row"))
    scored = model.transform(_with_parts(own, "_url"))
    rule = matching_rule(F.col("_host"), F.col("_path"), rules)
    unwanted = vector_to_array("_probability")[1]
    by_rule = F.create_map(*[F.lit(text) for pair in rules.items() for text in pair])[F.col("_rule")]
    return scored.withColumn("_rule", rule).select(
        "_row.*",
        F.struct(
            F.col("_host").alias("host"),
            F.col("_path").alias("path"),
            F.col("_rule").alias("rule"),
            unwanted.alias("unwanted"),
            F.coalesce(by_rule, F.when(unwanted >= 0.5, "block").otherwise("allow")).alias("verdict"),
        ).alias("judgement"),
    )
