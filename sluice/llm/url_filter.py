"""Accept or reject URLs by rules, and by character models where none fits.

URLs that a rule decides teach two character models, one of accepted and one
of rejected URLs.  A URL without a rule goes by the difference of its mean
log-likelihoods per character, turned into log odds by decided URLs that the
models have not seen.

Characters fall into 32 symbols, so all runs of three are 32,768 numbers.
Their log ratios are one array of that fixed size, which every task holds.
Everything is done by built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A symbol's number is its place here: digits count as 0, others as ~.  The
#: last number stands before and behind every URL.
SYMBOLS = LOWER + "0/.-~"
SIZE = 32
#: One decided URL in so many sets the scale instead of teaching the models.
SCALE_PART = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules ``host/path`` that fits a URL's host, or a
    domain above it, and the start of its path; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start),
                           F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def symbol_runs(text: Column) -> Column:
    """The numbers of all runs of three symbols, edges included."""
    plain = F.regexp_replace(F.translate(text, UPPER + "123456789", LOWER + "0" * 9), r"[^a-z0/.\-]", "~")
    edge = F.lit(SIZE - 1)
    symbols = F.concat(F.array(edge, edge), F.transform(
        F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1), F.array(edge))
    from_place = lambda k: F.slice(symbols, k, 1 << 30)
    add = lambda before, symbol: before * SIZE + symbol
    return F.filter(F.zip_with(F.zip_with(symbols, from_place(2), add), from_place(3), add), lambda run: run.isNotNull())


def _likelihood(count: str) -> Column:
    """Log chance of a run's last symbol after the others.

    Each order's counts are mixed with the next shorter one's chance, the more
    so the more different symbols have followed.  The frame holds every run
    once, with its count.
    """
    run, chance = F.col("run"), F.lit(1 / SIZE)
    for order in (1, 2, 3):
        repeats = SIZE ** (3 - order)  # runs that end in the same symbols
        ending = run % SIZE**order
        after = Window.partitionBy(F.floor(ending / SIZE))
        own = F.col(f"{count}_{order}")
        total, kinds = F.sum(own).over(after) / repeats, F.sum((own > 0).cast("double")).over(after) / repeats
        chance = (own + kinds * chance + 1e-9) / (total + kinds + 1e-9 * SIZE)
    return F.log(chance)


def log_ratios(decided: DataFrame) -> DataFrame:
    """One row with the array of every run's log ratio, from the columns
    ``runs`` and ``accepted``."""
    spark = decided.sparkSession
    counts = (decided.select("accepted", F.explode("runs").alias("run")).groupBy("run")
             .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")))
    runs = spark.range(SIZE**3).select(F.col("id").cast("int").alias("run")).join(counts, "run", "left")
    for count in ("yes", "no"):
        for order in (1, 2, 3):
            same = Window.partitionBy(F.col("run") % SIZE**order)
            runs = runs.withColumn(f"{count}_{order}", F.coalesce(F.sum(count).over(same), F.lit(0)).cast("double"))
    ratio = runs.select("run", (_likelihood("yes") - _likelihood("no")).cast("double").alias("ratio"))
    ordered = F.array_sort(F.collect_list(F.struct("run", "ratio")))
    return ratio.agg(F.transform(ordered, lambda r: r["ratio"]).alias("ratios"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict`` and ``ratio`` of every row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  ``ratio`` is the
    log odds of an accepted URL; without a rule its sign decides.  Repeated and
    null URLs keep their rows, and a null one is judged as an empty one.
    If the rules decide URLs of one kind only, the rest is allowed.
    """
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()))
    urls = urls.withColumn("ruled", ruled).withColumn("runs", symbol_runs(F.concat("host", "path")))

    decided = urls.where("ruled is not null").withColumn("accepted", F.col("ruled") == "allow")
    for_scale = F.pmod(F.xxhash64("host", "path"), F.lit(SCALE_PART)) == 0
    table = log_ratios(decided.where(~for_scale)).first().ratios
    ratios = F.from_json(F.lit("[" + ",".join(f"{r:.5g}" for r in table) + "]"), "array<double>")
    mean = F.aggregate("runs", F.lit(0.0), lambda total, run: total + F.get(ratios, run)) / F.size("runs")

    scale = {row.accepted: row for row in decided.where(for_scale).select("accepted", mean.alias("x"))
             .groupBy("accepted").agg(F.avg("x").alias("mean"), F.var_pop("x").alias("spread"),
                                      F.count("*").alias("rows")).collect()}
    ratio = F.lit(0.0)
    if len(scale) == 2:
        yes, no = scale[True], scale[False]
        spread = (yes.spread * yes.rows + no.spread * no.rows) / (yes.rows + no.rows)
        slope = (yes.mean - no.mean) / max(spread, 1e-6)
        ratio = (mean - (yes.mean + no.mean) / 2) * slope + math.log(yes.rows / no.rows)
    return (urls.withColumn("ratio", ratio)
            .select(id_column, "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("ratio") >= 0, "allow").otherwise("block")).alias("verdict"),
                    "ratio"))
