"""Hierarchical empirical Bayes estimates of the positive rate per host and path.

Each host's rate is drawn from a beta distribution centred on the corpus rate, and each path's from
one centred on its host's rate. The prior strength at each level is estimated by the method of
moments. Sites with few documents shrink towards the parent rate, while large sites are dominated
by their own data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.frames import store
from shoppulse.operators.joins import lookup_join

# Bounds on prior strength: the weight of the parent rate, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6
# Clamp priors away from 0 and 1 so that a document's own evidence can still outweigh them.
MIN_PRIOR = 1e-4


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without a leading `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_folder(url: Column) -> Column:
    """Extract the first directory of a URL's path, or an empty string for top-level pages."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def with_site_priors(df: DataFrame, scores: dict[str, Column]) -> DataFrame:
    """Add a leave-one-out `<name>_prior` per score, based on each row's `host` and `path`.

    Each score is a row's probability of being positive. A row is excluded from its own host and
    path totals, so its evidence can be combined with the prior without double counting. Null hosts
    and paths form their own groups.
    """
    totals = [F.sum(score).alias(name) for name, score in scores.items()]
    paths = store(df.groupBy("host", "path").agg(F.count("*").alias("n"), *totals))
    hosts = paths.groupBy("host").agg(
        *(F.sum(c).alias(f"host_{c}") for c in ("n", *scores))
    )
    renamed = paths.withColumnsRenamed({c: f"path_{c}" for c in ("n", *scores)})
    sites = store(lookup_join(renamed, hosts, ["host"]))
    rates = paths.agg(
        *((F.sum(name) + 0.5) / (F.sum("n") + 1) for name in scores)
    ).first()
    host_n, path_n = F.col("host_n"), F.col("path_n")

    priors = []
    for (name, row_score), rate in zip(scores.items(), rates):
        host_sum = F.col(f"host_{name}")
        path_sum = F.col(f"path_{name}")
        corpus_rate = F.lit(rate or 0.5)
        host_strength = _estimate_prior_strength(hosts, host_sum, host_n, corpus_rate)
        sibling_rate = _posterior_mean(
            host_sum - path_sum, host_n - path_n, corpus_rate, host_strength
        )
        path_strength = _estimate_prior_strength(
            sites.filter(path_n < host_n), path_sum, path_n, sibling_rate
        )
        host_prior = _posterior_mean(
            host_sum - row_score, host_n - 1, corpus_rate, host_strength
        )
        path_prior = _posterior_mean(
            path_sum - row_score, path_n - 1, host_prior, path_strength
        )
        clamped = F.least(
            F.greatest(path_prior, F.lit(MIN_PRIOR)), F.lit(1 - MIN_PRIOR)
        )
        priors.append(clamped.alias(f"{name}_prior"))
    return lookup_join(df, sites, ["host", "path"]).select(*df.columns, *priors)


def _posterior_mean(
    positives: Column, count: Column, prior_mean: Column, strength: float
) -> Column:
    """Return the posterior mean of a site's positive rate."""
    return (positives + strength * prior_mean) / (count + strength)


def _estimate_prior_strength(
    sites: DataFrame, positives: Column, count: Column, prior_mean: Column
) -> float:
    """Estimate the prior's pseudo-count from the overdispersion of sites around `prior_mean`."""
    variance = prior_mean * (1 - prior_mean)
    excess_variance = F.sum(F.pow(positives - count * prior_mean, 2) / count - variance)
    correlation = sites.agg(
        F.try_divide(excess_variance, F.sum((count - 1) * variance))
    ).first()[0]
    if not correlation or correlation < 0:
        return MAX_STRENGTH
    return min(max(1 / correlation - 1, MIN_STRENGTH), MAX_STRENGTH)
