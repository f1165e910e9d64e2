"""Judge page addresses by fixed rules and by the reputation of their hosts.

The reputation is the share of good pages among a host's labelled ones, shrunk
by beta-binomial priors: a host towards its registered domain, the domain
towards its suffix, the suffix towards all pages.  How strongly follows from
how much the groups of each level differ.
"""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.common import ascii_lower, stored

# Where Linux distributions install the list of publicsuffix.org.
SUFFIX_FILE = "/usr/share/publicsuffix/public_suffix_list.dat"


def _suffix_lines(spark: SparkSession) -> list[str]:
    file = os.environ.get("PUBLIC_SUFFIX_FILE", SUFFIX_FILE)
    if "PUBLIC_SUFFIX_FILE" in os.environ or os.path.exists(file):
        with open(file, encoding="utf-8") as f:
            return f.read().splitlines()
    # Java comes with the list as an archive of one file for each last label; a byte before each rule tells its section.
    home = spark.sparkContext._jvm.java.lang.System.getProperty("java.home")
    with zipfile.ZipFile(os.path.join(home, "lib", "security", "public_suffix_list.dat")) as archive:
        return [line[1:] for name in archive.namelist() for line in archive.read(name).decode().splitlines()]


def public_suffixes(spark: SparkSession) -> DataFrame:
    """The public suffix list: rule.

    It is read from the file that PUBLIC_SUFFIX_FILE names, else from the one that
    the system has installed, else from the copy that every Java installation has.
    """
    rules = {line.split()[0] for line in _suffix_lines(spark) if line.strip() and not line.startswith("//")}
    # Hosts may be written in Unicode or in its ASCII form.
    ascii_form = lambda rule: ".".join(x if x.isascii() else x.encode("idna").decode() for x in rule.split("."))
    return spark.createDataFrame([(r,) for r in sorted(rules | set(map(ascii_form, rules)))], "rule string")


def with_domains(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add suffix, the longest public one, and domain, which has one label more, to rows of different ``host``.

    A rule is a suffix; ``*.`` before it stands for any one label, and ``!``
    marks a name that is registered although such a rule fits it.  Without a
    rule the last label is the suffix.  A host that is a suffix is its own domain.
    """
    name = F.regexp_replace("rule", r"^(\*\.|!)", "")
    more = F.when(F.col("rule").startswith("!"), -1).when(F.col("rule").startswith("*."), 1).otherwise(0)
    rules = suffixes.select(name.alias("ending"), (F.size(F.split(name, r"\.")) + more).alias("length"),
                            (more == -1).alias("exception"))
    labels = F.split("host", r"\.")
    last = lambda n: F.when(F.size(labels) > n, F.array_join(F.slice(labels, -n, n), ".")).otherwise(F.col("host"))
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    # The public suffixes are a few thousand, however many hosts there are.
    fitting = (hosts.select("host", F.explode(endings).alias("ending")).join(F.broadcast(rules), "ending")
               .groupBy("host").agg(F.coalesce(F.max(F.when(F.col("exception"), F.col("length"))), F.max("length"))
                                    .alias("length")))
    length = F.coalesce("length", F.lit(1))
    return (hosts.join(fitting, "host", "left").withColumn("suffix", last(length))
            .withColumn("domain", last(length + 1)).drop("length"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    begin = F.locate("://", url)
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url)))
    return (F.coalesce(ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as struct(length, rule, verdict), or null.

    A rule is (verdict, host/path): it fits its host and the hosts below it, if
    the path starts with the rule's path.
    """
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        match = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        fits.append(F.when(match, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                           F.lit(verdict).alias("verdict"))))
    if not fits:
        return F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return fits[0] if len(fits) == 1 else F.greatest(*fits)


def _strength(groups: DataFrame, prior: str) -> Column:
    """Pseudo-count of a level's prior by the method of moments, from 1 (groups differ) to 1000 (alike)."""
    mean = F.sum("good") / F.sum("labelled")
    spread = F.sum(F.col("labelled") * F.pow(F.col("good") / F.col("labelled") - F.col(prior), 2))
    noise = F.count("*") * mean * (1 - mean)
    between = (spread - noise) / F.greatest(F.sum("labelled") - F.count("*"), F.lit(1))
    return F.coalesce(F.least(F.greatest(mean * (1 - mean) / F.greatest(between, F.lit(1e-9)), F.lit(1.0)),
                              F.lit(1000.0)), F.lit(1000.0))


def _shrunk(groups: DataFrame, prior: str, name: str) -> DataFrame:
    """Add ``name``, the rate of good pages shrunk towards the column ``prior``, and its pseudo-count."""
    strength = groups.where("labelled > 0").agg(_strength(groups, prior).alias("strength"))
    # One row: the level's pseudo-count.
    value = strength.first()["strength"]
    return (groups.withColumn(f"{name}_weight", F.col("labelled") + F.lit(value))
            .withColumn(name, (F.col("good") + F.lit(value) * F.col(prior)) / F.col(f"{name}_weight")))


def reputations(spark: SparkSession, outcomes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Per host: rate (posterior mean share of good pages) and upper bound, from rows (host, good).

    good is true, false or null (not labelled); hosts without labels get their
    domain's or suffix's rate.  Without any label every rate is one half.
    """
    counts = stored(spark, outcomes.groupBy("host").agg(
        F.count("good").alias("labelled"), F.count_if("good").alias("good")), "host-counts")
    hosts = stored(spark, with_domains(counts, suffixes), "host-domains")
    summed = [F.sum("labelled").alias("labelled"), F.sum("good").alias("good")]
    domains = hosts.groupBy("suffix", "domain").agg(*summed)
    suffixes = domains.groupBy("suffix").agg(*summed)
    total = suffixes.agg(*summed).first()
    overall = ((total["good"] or 0) + 1) / ((total["labelled"] or 0) + 2)
    by_suffix = _shrunk(suffixes.withColumn("overall", F.lit(overall)), "overall", "suffix_rate")
    by_domain = stored(spark, _shrunk(domains.join(by_suffix.select("suffix", "suffix_rate"), "suffix"),
                                      "suffix_rate", "domain_rate"), "domain-rates")
    by_host = _shrunk(hosts.join(by_domain.select("suffix", "domain", "domain_rate"), ["suffix", "domain"]),
                      "domain_rate", "rate")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("rate_weight") + 1))
    return by_host.select("host", "labelled", "rate", deviation.alias("deviation"))


def judge(spark: SparkSession, pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id",
          url_col: str = "url", good_col: str = "good", least_good: float = 0.5, deviations: float = 1.645,
          suffixes: DataFrame | None = None) -> DataFrame:
    """Allow or block every page address; one row per input row.

    Columns: id, host, path, rule (the longest fitting one, else null), verdict
    and rate.  Without a rule, a page is blocked if even the upper bound of its
    host's share of good pages (``deviations`` above the mean) stays below
    ``least_good``.  ``good_col`` is a boolean label, null where unknown.
    Addresses that are null or have no ``://`` share the empty host.  Domains are
    registered below ``suffixes`` (rule), by default those of ``public_suffixes``.
    """
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"),
                         F.col(good_col).alias("good"))
    known = stored(spark, reputations(
        spark, split.select("host", "good"), public_suffixes(spark) if suffixes is None else suffixes), "host-reputations")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    bound = F.least(F.col("rate") + deviations * F.col("deviation"), F.lit(1.0))
    return (split.join(known, "host").withColumn("fit", rule)
            .select("id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(bound < least_good, "block").otherwise("allow")).alias("verdict"),
                    "rate"))
