"""Judge page urls by rules, and the hosts that no rule covers by who links to whom.

A rule names a host and the start of a path; it covers that host and all its
subdomains, and the longest rule that fits decides. Hosts whose pages the rules
allow are trusted seeds, hosts whose pages they block are distrusted seeds.
Trust follows the links between hosts (personalised PageRank); distrust follows
them backwards, to hosts whose links lead to blocked ones. A page without a rule is
blocked when its host gathers enough distrust. A host that trusted ones link to needs up
to half as much again, so links from others never clear one that links to blocked hosts alone.

Everything is a DataFrame operation. A NULL url, or one without ``://``, has an
empty host and path; no rule covers it and it is allowed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.skew import join_spread
from cellar.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""

# (host, start of the path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return (F.coalesce(host, F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host, the rules of it and of the domains above it, longest first.

    ``rules`` has host, path and verdict. A host has as many domains above it
    as it has dots, so the join grows with the hosts and not with the rules.
    """
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (hosts.select("host", F.explode(above).alias("domain"))
               .join(rules.select(F.col("host").alias("domain"), "path", "verdict"), "domain"))
    rule = F.concat("domain", "path")
    return fitting.groupBy("host").agg(F.sort_array(F.collect_list(F.struct(
        F.length(rule).alias("length"), rule.alias("rule"), "path", "verdict")), asc=False).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: (source, target, n)."""
    targets = F.regexp_extract_all("html", F.lit(LINK), F.lit(1))
    return (pages.where(F.col("host") != "")
            .select(F.col("host").alias("source"), F.explode(targets).alias("target"))
            .withColumn("target", F.translate(F.regexp_replace("target", r"^.*@|:\d*$", ""), UPPER, LOWER))
            .where((F.col("source") != F.col("target")) & (F.col("target") != ""))
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))


def spread(seeds: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Trust and distrust of every host that gathers any: (kind, host, score).

    ``seeds`` has kind ("trust" or "distrust"), host and seed between 0 and 1.
    A host passes its trust on in parts, one for each of its links. Its distrust
    is its seed and, for the rest up to 1, the mean distrust of what it links to;
    so it does not matter how many others link there too.

    Rounds go on until one raises no host by more than the tolerance, however
    many hosts have settled. Links pass on less than they get, so the number of
    rounds does not depend on the number of hosts in a chain. Each round is
    written out, so a lost executor costs one round.
    """
    total = links.groupBy("source").agg(F.sum("n").alias("all"))
    shares = links.join(total, "source").withColumn("share", follow * F.col("n") / F.col("all"))
    edges = materialize(
        shares.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "share")
        .unionByName(shares.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"),
                                   F.col("source").alias("to"), "share")))
    none, distrust = F.lit(0.0), F.col("kind") == "distrust"
    gain = F.when(distrust, 1 - F.col("seed")).otherwise(1.0) * F.col("passed")
    scores = materialize(seeds.where("seed > 0").select(
        "kind", "host", "seed", F.col("seed").alias("score"), F.col("seed").alias("gained")))
    while True:
        passed = scores.where("gained > 0").join(edges, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), none.alias("seed"), none.alias("score"),
            (F.col("gained") * F.col("share")).alias("passed"))
        scores = materialize(
            scores.select("kind", "host", "seed", "score", none.alias("passed")).unionByName(passed)
            .groupBy("kind", "host").agg(*[F.sum(c).alias(c) for c in ("seed", "score", "passed")])
            .select("kind", "host", "seed", (F.col("score") + gain).alias("score"), gain.alias("gained")))
        if (scores.agg(F.max("gained")).first()[0] or 0.0) <= tolerance:
            return scores.select("kind", "host", "score")


def judge(pages: DataFrame, rules: DataFrame, least_distrust: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for each (page_id, url, html) row."""
    host, path = split_url(F.col("url"))
    placed = pages.withColumns({"host": host, "path": path})
    slim = placed.select("page_id", "host", "path")
    fitting = host_rules(slim.select("host").distinct(), rules)
    first = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    sizes = materialize(slim.groupBy("host").agg(F.count(F.lit(1)).alias("n")))
    fitting = fitting.join(sizes, "host")
    ruled = materialize(join_spread(slim, fitting, "host", "n", [F.col("page_id"), F.col("path")]).withColumn("first", first).select(
        "page_id", "host", "path", F.col("first.rule").alias("rule"), F.col("first.verdict").alias("ruled")))

    share = lambda verdict: F.avg(F.coalesce((F.col("ruled") == verdict).cast("double"), F.lit(0.0)))
    by_host = ruled.where("host <> ''").groupBy("host").agg(
        share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = by_host.select("host", F.stack(F.lit(2), F.lit("trust"), "trust", F.lit("distrust"), "distrust")
                           .alias("kind", "seed")).select("kind", "host", "seed")
    scores = spread(seeds, host_links(placed)).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k)
          for k in ("trust", "distrust")])
    # Trust adds up over links to a host, so it is brought to the scale from 0 to 1 first.
    needed = least_distrust * (1 + 0.5 * (1 - F.exp(-F.col("trust"))))
    distrusted = F.col("distrust") >= needed
    scores = scores.join(sizes, "host")
    return join_spread(ruled, scores, "host", "n", [F.col("page_id"), F.col("path")]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(distrusted, "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def url_report(spark, source_dir: str) -> DataFrame:
    """Per page: host, path, the rule that decides, and the verdict."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(pages, rules)
