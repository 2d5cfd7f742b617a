"""Filter pages by URL using explicit rules first, then an empirical Bayes host reputation score.

A host with only a few labelled pages gives a noisy estimate, so its bad-page rate is shrunk towards
that of its registered domain, which is shrunk towards that of its public suffix, and in turn
towards the global rate. Each step is a beta-binomial update. The prior mean comes from the parent
level, and the prior strength from the variance between siblings. The implementation uses only
built-in expressions, aggregations with map-side combine, and joins whose skewed keys Spark can
split.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.joins import join_skewed
from tillwright.llm.support.columns import PassthroughColumns, text_or_empty
from tillwright.llm.support.steps import stored

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
    ),
    *(
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "github.io",
        "gov.uk",
        "net.au",
        "org.au",
        "org.uk",
    ),
)

_HOST_LEVELS = ("suffix", "domain", "site")

# Lower and upper bounds on prior strength, as a pseudo-count of pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 50.0


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


def _with_url_parts(df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``host``, ``path`` and the ``_HOST_LEVELS`` columns (bare hostname, domain, suffix)."""
    url, url_pattern = text_or_empty("url"), r"://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(url, url_pattern, 1)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip_address = F.col("site").rlike(r"\A([0-9.]+|\[.*\])\z")

    def extract_suffix(extra_labels: int) -> Column:
        result = F.substring_index("site", ".", -1 - extra_labels)
        for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
            is_known_suffix = F.substring_index("site", ".", -num_labels).isin(
                list(suffixes)
            )
            candidate = F.substring_index("site", ".", -num_labels - extra_labels)
            result = F.when(is_known_suffix, candidate).otherwise(result)
        return result

    return (
        df.withColumns({"host": host, "path": F.regexp_extract(url, url_pattern, 2)})
        .withColumn("site", site)
        .withColumn(
            "domain", F.when(is_ip_address, F.col("site")).otherwise(extract_suffix(1))
        )
        .withColumn(
            "suffix", F.when(is_ip_address, "(address)").otherwise(extract_suffix(0))
        )
    )


def _with_level_counts(df: DataFrame, site_counts: DataFrame) -> DataFrame:
    """Add counts of labelled pages (``n_<level>``) and bad pages (``bad_<level>``) per level."""
    for level in _HOST_LEVELS:
        aliases = {metric: f"{metric}_{level}" for metric in ("n", "bad")}
        totals = site_counts.groupBy(level).agg(
            *(F.sum(metric).alias(alias) for metric, alias in aliases.items())
        )
        df = join_skewed(df, totals, [level], "left").fillna(0, list(aliases.values()))
    return df


def _estimate_prior_strengths(
    level_counts: DataFrame, global_rate: float
) -> dict[str, float]:
    """Estimate each level's prior strength by the method of moments.

    If siblings' rates follow a beta distribution of mean ``m`` and strength ``s``, then
    ``E[(bad - n * m) ** 2] = n * m * (1 - m) * (1 + (n - 1) / (s + 1))``.
    """
    moments, mean = [], F.lit(global_rate)
    for level in _HOST_LEVELS:
        num_pages = F.col(f"n_{level}")
        rate = F.col(f"bad_{level}") / F.col(f"n_{level}")
        # There is one row per site, so weight the rows to count each domain or suffix only once.
        weight = F.col("n_site") / num_pages
        variance = mean * (1 - mean)
        excess_variance = F.sum(weight * (num_pages * (rate - mean) ** 2 - variance))
        moments.append(
            F.try_divide(excess_variance, F.sum(weight * (num_pages - 1) * variance))
        )
        mean = rate
    min_dispersion = 1 / (_STRONGEST_PRIOR + 1)
    return {
        level: max(1 / max(dispersion or 0.0, min_dispersion) - 1, _WEAKEST_PRIOR)
        for level, dispersion in zip(_HOST_LEVELS, level_counts.agg(*moments).first())
    }


def _compute_beta_posterior(
    prior_strengths: dict[str, float], global_rate: float
) -> tuple[Column, Column]:
    """Return the mean and strength of a site's beta posterior.

    Each level's update excludes the pages of its child level to avoid double counting.
    """
    mean = F.lit(global_rate)
    for level, child_level in zip(_HOST_LEVELS, [*_HOST_LEVELS[1:], None]):
        num_pages, num_bad = (
            F.col(f"{metric}_{level}")
            - (F.col(f"{metric}_{child_level}") if child_level else 0)
            for metric in ("n", "bad")
        )
        strength = num_pages + prior_strengths[level]
        mean = (num_bad + mean * prior_strengths[level]) / strength
    return mean, strength


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    matches = (
        F.when(rule.fits(), F.lit([str(rule), rule.verdict])) for rule in ranked_rules
    )
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.4,
    z_score: float = 1.645,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each ``url`` in ``pages`` using labelled ``outcomes`` (``url`` and ``bad`` columns).

    Adds:

    - ``host``: the text from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
      lowercased;
    - ``path``: the text from the end of the host to the next ``?`` or ``#``;
    - ``rule``: the longest matching rule, or null. Block rules take precedence in a tie;
    - ``verdict``: the matching rule's verdict. If no rule matches, ``block`` when ``bad_rate_low``
      exceeds ``max_bad_rate`` and ``allow`` otherwise;
    - ``bad_rate``: the posterior mean of the host's bad-page rate;
    - ``bad_rate_low``: that mean minus ``z_score`` standard deviations. The default gives an
      approximate 95% lower bound.

    Reputation ignores userinfo and port, and a host with no outcomes inherits its domain's
    reputation. URLs that are null or lack ``://`` get an empty host and path, and share one
    reputation. Outcomes with a null ``bad`` are ignored, and outcomes are not deduplicated. With no
    outcomes, only rules can block a URL. Duplicate pages get identical results, and empty input
    produces empty output.
    """
    labelled_df = _with_url_parts(
        outcomes.select("url", "bad").filter("bad IS NOT NULL"), suffixes
    )
    site_counts = labelled_df.groupBy(*_HOST_LEVELS).agg(
        F.count("*").alias("n"), F.count_if("bad").alias("bad")
    )
    site_counts = stored(site_counts, "site-outcomes")
    global_rate = (
        site_counts.agg((F.sum("bad") + 0.5) / (F.sum("n") + 1)).first()[0] or 0.0
    )
    prior_strengths = _estimate_prior_strengths(
        _with_level_counts(site_counts.select(*_HOST_LEVELS), site_counts), global_rate
    )
    mean, strength = _compute_beta_posterior(prior_strengths, global_rate)
    rate = F.col("bad_rate")
    lower_bound = F.greatest(
        rate - z_score * F.sqrt(rate * (1 - rate) / (strength + 1)), F.lit(0.0)
    )
    passthrough = PassthroughColumns(pages, "url")
    scored_df = _with_level_counts(
        _with_url_parts(passthrough.frame, suffixes), site_counts
    )
    scored_df = scored_df.withColumns(
        {"bad_rate": mean, "fitting": _match_longest_rule(rules)}
    )
    reputation_verdict = F.when(lower_bound > max_bad_rate, BLOCK).otherwise(ALLOW)
    return passthrough.restore(
        scored_df,
        "host",
        "path",
        rule=F.col("fitting")[0],
        verdict=F.coalesce(F.col("fitting")[1], reputation_verdict),
        bad_rate=rate,
        bad_rate_low=lower_bound,
    )
