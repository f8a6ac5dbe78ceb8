"""URL filters: host and path rules, and a classifier for all other URLs.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained by Spark from a small labelled table of URLs.  Splitting,
rules and scoring are column expressions, so they run where the pages are read.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.session import read_table

SLOTS = 1024
GRAMS = (2, 3, 4)

#: Invented URLs of the kind that crawls keep (0) and drop (1).
LABELLED_URLS = [(f"http://{url}", label) for label, urls in (
    (0, """
    news.example.com/world/2021/election-results.html   www.example.org/wiki/Mountain_range   docs.example.net/guide/install
    library.example.edu/catalogue/item/4411   weather.example.com/en/forecast/12   blog.gardener.example.net/growing-tomatoes
    recipes.example.org/fr/soupe/88   museum.example.org/exhibitions/ancient-pottery   www.university.example.edu/physics/lectures/3
    travel.example.com/de/berge/wandern.html   forum.example.net/thread/9911   history.example.org/en/812   city.example.gov/services/water
    thenorthern.example.com/en/51   thereader.example.net/es/602/   m.thestation.example.org/en/77?page=2   otherthing.example.com/fr/19
    www.interior.example.net/de/340.html   blog.another.example.org/en/215   theater.example.com/es/96   tinder-box.example.org/en/7
    www.thethree.example.net/en/266   www.another.example.net/es/3854   thinner.example.net/de/51#top   archive.example.net   poetry.example.net
    m.therein.example.net/en/8   gallery.example.net/fr/2   concerts.example.com   www.threshold.example.com/de/6789   stationer.example.net/7
    science.example.com/articles/cell-biology   journal.example.org/volume/7/issue/2   hospital.example.org/patients/visiting
    radio.example.net/programme/evening-concert   theheron.example.org/en/418/   erosion.example.com/en/903.html   intention.example.net/fr/64
    """),
    (1, """
    casino-royal.example.com/en/1   www.online-casino.example.net/play/2   win-big-casino.example.org/slots   casino-win.example.org/bonus
    free-bets-today.example.com/en/44   best-bets.example.net/football-tips   bets-free.example.org/odds/3   sportsbets.example.com/win
    cheap-pills-online.example.com/buy   www.discount-pills.example.org/en/8   cheap-meds.example.net/order   pills-cheap.example.com/viagra
    adult-video.example.net/en/9   adult-chat.example.org/girls   xxx-adult.example.com/free   adult-x-cams.example.net/live   hot-adult.example.org/en/5
    spam-links.example.com/en/31   link-farm.example.net/seo   spam-farm-links.example.com/page/9   seo-spam.example.org/backlinks
    ads-tracker.example.com/click   track-ads.example.net/pixel   ads-click.example.org/en/2   www.popup-ads.example.com/track   adserver-track.example.net/r
    free-money-win.example.com/claim   win-prize.example.net/free-gift   fast-loans.example.org/cheap-credit   replica-watches.example.com/cheap
    """),
) for url in urls.split()]

#: (host, path prefix, verdict); a rule covers the host and its subdomains.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column | str) -> Column:
    """Host after the first ``://`` with A-Z lower-cased; empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit(""))
    return F.translate(rest, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column | str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def letters(text: Column) -> Column:
    """Characters of ``text`` between marks for its start and end."""
    return F.split(F.concat(F.lit("^"), text, F.lit("$")), "")


def slots(host: str, path: str) -> Column:
    """Distinct slots of the n-grams in two columns of ``letters``, as an int array."""

    def grams(name: str, mark: str, n: int) -> Column:
        starts = F.slice(name, F.lit(1), F.greatest(F.size(name) - n + 1, F.lit(0)))
        return F.transform(starts, lambda c, i: F.xxhash64(F.lit(mark), c, *(F.get(F.col(name), i + k) for k in range(1, n))))

    found = F.concat(*(grams(part, mark, n) for part, mark in ((host, "host"), (path, "path")) for n in GRAMS))
    return F.array_distinct(F.transform(found, lambda h: F.pmod(h, F.lit(SLOTS)).cast("int")))


def fit_weights(labelled: DataFrame) -> tuple[list[float], float]:
    """Weights of all slots and the intercept, from a small table of ``url`` and ``label`` (1: block).

    The table is read as one partition: every training step is a Spark job.
    """
    split = labelled.coalesce(1).select(
        F.col("label").cast("double"), letters(host_of("url")).alias("host"), letters(path_of("url")).alias("path")
    )
    rows = split.select("label", slots("host", "path").cast("array<string>").alias("slots"))
    ones = CountVectorizerModel.from_vocabulary([str(i) for i in range(SLOTS)], "slots", "features")
    learner = LogisticRegression(maxIter=60, regParam=0.02, standardization=False)
    model = learner.fit(ones.transform(rows).select("label", "features"))
    return model.coefficients.tolist(), float(model.intercept)


def block_probability(host: str, path: str, weights: list[float], intercept: float) -> Column:
    """Probability that a URL, given as two columns of ``letters``, is to be blocked."""
    table = F.lit(weights)
    total = F.aggregate(slots(host, path), F.lit(intercept), lambda acc, i: acc + F.get(table, i))
    return 1 / (1 + F.exp(-total))


def best_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix),
            F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, prefix, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]] = RULES, threshold: float = 0.5
) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` of every page.

    A fitting rule decides; without one, pages with a block probability of
    ``threshold`` or more are blocked.  Null urls have an empty host and path.
    """
    weights, intercept = fit_weights(labelled)
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    host, path = F.col("host"), F.col("path")
    # Each part is split once, in a column of its own; all n-grams read that column.
    split = parts.select("*", letters(host).alias("_host"), letters(path).alias("_path"))
    scored = split.select(
        "page_id", "host", "path", best_rule(host, path, rules).alias("fit"),
        block_probability("_host", "_path", weights, intercept).alias("block_score"),
    )
    learnt = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learnt).alias("verdict"), "block_score"
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every page's url by the default rules and labelled URLs."""
    labelled = spark.createDataFrame(LABELLED_URLS, "url string, label int")
    return judge_urls(read_table(spark, tables, "pages"), labelled)
