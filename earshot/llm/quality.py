"""Score document quality by combining a text classifier with a site-level prior.

A logistic regression on text statistics scores each document. A beta-binomial posterior then
estimates the rate of high-quality documents per host and per path within a host. Path rates are
shrunk toward the host rate and host rates toward the corpus rate, with more shrinkage for smaller
groups. The prior strength is estimated from the variance between hosts and between paths, so if
they do not differ, the score depends only on the text. The site rate then replaces the corpus rate
as the document's prior.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import deduplicate_by_key, store
from earshot.llm.labels import sample_by_id, clean_labels
from earshot.llm.text_statistics import STATISTICS, add_statistics
from earshot.operators.skew import join_skewed

# Each statistic is modelled as a linear spline with knots at these quantiles of the training data.
_KNOT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.9)
_RIDGE_PENALTY = 1.0
# Minimum and maximum prior weight, as a pseudo-count of documents.
_PRIOR_WEIGHTS = (1.0, 1e9)
_RATE_MARGIN = 1e-3


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic model whose log odds are `intercept + sum(weight * max(statistic - knot, 0))`.

    `base_rate` is the smoothed positive rate of the training data.
    """

    intercept: float
    terms: list[tuple[str, float, float]]
    base_rate: float

    def logit(self) -> Column:
        """Return the log odds as an expression over the STATISTICS columns."""
        hinge_terms = (
            f"{weight!r}D * greatest({name} - {knot!r}D, 0D)"
            for name, knot, weight in self.terms
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *hinge_terms]))


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host without "www." and its first path segment, each null if absent."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    segment = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]+)/", 1)
    return host, F.nullif(segment, F.lit(""))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    label: str = "quality",
    threshold: float = 0.5,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return (doc_id, text_score, host_rate, path_rate, score, keep) for every document.

    `host` and `path` identify a document's source, e.g. as returned by `extract_host_and_path`. The
    text classifier is trained on at most `max_examples` labelled documents, sampled by a hash of
    the id. Site rates are leave-one-out estimates over all documents: each contributes its label,
    or its `text_score` if unlabelled. `keep` is true when `score` is at least `threshold`.

    A null, empty or blank text scores 0. A null host falls back to the corpus rate, and a null path
    to the host rate. Labels other than 0 and 1, labels with no matching document and conflicting
    labels are ignored; with no labels, every text scores 0.5. Rows with a null doc_id are dropped,
    duplicate doc_ids keep the smallest text, and other columns are ignored. Empty input produces no
    rows, and long texts are not truncated.
    """
    host, path = (
        F.col(level) if isinstance(level, str) else level for level in (host, path)
    )
    keyed_docs = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.when(host.isNotNull(), F.xxhash64(host)).alias("host"),
        F.xxhash64(host, host.isNull(), path).alias("site"),
        (host.isNotNull() & path.isNotNull()).alias("has_path"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    feature_fields = ", ".join(f"{name} float" for name in STATISTICS)
    schema = f"doc_id long, host long, site long, has_path boolean, {feature_fields}"
    features = keyed_docs.mapInArrow(add_statistics, schema)
    features = store(
        features.join(clean_labels(labels, label), "doc_id", "left"), "statistics"
    )
    has_words = F.col("log_words") > 0
    examples = features.filter(F.col("label").isNotNull() & has_words)
    classifier = _fit_classifier(sample_by_id(examples, max_examples))

    predictions = features.withColumn("logit", F.when(has_words, classifier.logit()))
    predictions = predictions.withColumn("text_score", _sigmoid(F.col("logit")))
    evidence = F.coalesce(F.col("label").cast("double"), "text_score").alias("evidence")
    predictions = predictions.select(
        "doc_id", "host", "site", "has_path", "logit", "text_score", evidence
    )
    with_rates, corpus_rate = _add_site_rates(
        store(predictions, "evidence"), classifier.base_rate
    )
    score = _sigmoid(
        F.col("logit") + _logit(F.col("path_rate")) - _logit(F.lit(corpus_rate))
    )
    scored = with_rates.select(
        "doc_id", "text_score", "host_rate", "path_rate", score.alias("score")
    )
    return scored.withColumn("keep", F.col("score") >= threshold)


def _add_site_rates(
    predictions: DataFrame, fallback_rate: float
) -> tuple[DataFrame, float]:
    """Add the posterior means `host_rate` and `path_rate`; also return the corpus rate."""
    site_stats = predictions.groupBy("site", "host", "has_path").agg(
        F.count("*").alias("n_site"),
        F.sum("evidence").alias("good_site"),
        F.sum(F.col("evidence") ** 2).alias("squares"),
    )
    site_stats = store(site_stats, "sites")
    host_stats = site_stats.groupBy("host").agg(
        F.sum("n_site").alias("n_host"), F.sum("good_site").alias("good_host")
    )
    host_stats = store(host_stats, "hosts")
    n_docs, n_positive = site_stats.agg(F.sum("n_site"), F.sum("good_site")).first()
    corpus_rate = n_positive / n_docs if n_docs else fallback_rate
    site_stats = store(join_skewed(site_stats, host_stats, "host"), "host-sites")
    host_weight, path_weight = _prior_weights(site_stats)

    def posterior_mean(level: str, weight: float, prior: Column) -> Column:
        leave_one_out_sum = F.col(f"good_{level}") - F.col("evidence")
        return (leave_one_out_sum + weight * prior) / (F.col(f"n_{level}") - 1 + weight)

    counts = site_stats.select("site", "n_site", "good_site", "n_host", "good_host")
    host_rate = F.coalesce(
        posterior_mean("host", host_weight, F.lit(corpus_rate)), F.lit(corpus_rate)
    )
    with_rates = join_skewed(predictions, counts, "site", "left").withColumn(
        "host_rate", host_rate
    )
    path_rate = F.when(
        F.col("has_path"), posterior_mean("site", path_weight, F.col("host_rate"))
    )
    return (
        with_rates.withColumn("path_rate", F.coalesce(path_rate, "host_rate")),
        corpus_rate,
    )


def _prior_weights(site_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior pseudo-counts for hosts (corpus rate) and for paths (host rate).

    These are ANOVA method-of-moments estimates: the within-group variance divided by the variance
    of the true group rates.
    """
    n_docs = F.col("n_site").cast("double")
    n_positive = F.col("good_site")
    host_fraction = n_docs / F.col("n_host")
    sums = site_stats.agg(
        F.sum(n_docs).alias("n"),
        F.sum(n_positive).alias("good"),
        F.sum("squares").alias("by_document"),
        F.sum(n_positive**2 / n_docs).alias("by_site"),
        F.sum(n_positive * F.col("good_host") / F.col("n_host")).alias("by_host"),
        F.count("*").alias("sites"),
        F.round(F.sum(host_fraction)).alias("hosts"),
        F.sum(n_docs * host_fraction).alias("site_sizes"),
        F.sum(n_docs * F.col("n_host")).alias("host_sizes"),
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHTS
    if not sums.sites:
        return max_weight, max_weight

    def estimate_weight(
        group_ss: float,
        parent_ss: float,
        n_groups: float,
        n_parents: float,
        size_term: float,
    ) -> float:
        if n_groups <= n_parents or sums.n <= n_groups:
            return max_weight
        within_var = (sums.by_document - group_ss) / (sums.n - n_groups)
        between_var = (group_ss - parent_ss - (n_groups - n_parents) * within_var) / (
            sums.n - size_term
        )
        return (
            min(max(within_var / between_var, min_weight), max_weight)
            if between_var > 1e-12
            else max_weight
        )

    return (
        estimate_weight(
            sums.by_host, sums.good**2 / sums.n, sums.hosts, 1, sums.host_sizes / sums.n
        ),
        estimate_weight(
            sums.by_site, sums.by_host, sums.sites, sums.hosts, sums.site_sizes
        ),
    )


def _fit_classifier(examples: DataFrame) -> QualityClassifier:
    """Fit a ridge logistic regression by Newton's method, on a bounded sample on the driver."""
    table = examples.select("label", *STATISTICS).toArrow()
    labels = table["label"].to_numpy()
    base_rate = float((labels.sum() + 0.5) / (len(labels) + 1))
    if len(np.unique(labels)) < 2:
        return QualityClassifier(math.log(base_rate / (1 - base_rate)), [], base_rate)
    terms, columns = [], [np.ones(len(labels))]
    for name in STATISTICS:
        values = table[name].to_numpy().astype(np.float64)
        # Floor the standard deviation at 0.02 so scaling does not amplify near-constant ratios.
        scale = max(values.std(), 0.02)
        for knot in np.unique([0, *np.quantile(values, _KNOT_QUANTILES)]):
            terms.append((name, float(knot), scale))
            columns.append(np.maximum(values - knot, 0) / scale)
    design = np.column_stack(columns)
    means = np.append(0, design[:, 1:].mean(axis=0))
    design -= means
    penalty = np.append(1e-3, np.full(len(terms), _RIDGE_PENALTY))
    weights = np.zeros(len(penalty))
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - penalty * weights)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    rescaled_terms = [
        (name, knot, float(w / scale))
        for (name, knot, scale), w in zip(terms, weights[1:])
    ]
    return QualityClassifier(
        float(weights[0] - means @ weights), rescaled_terms, base_rate
    )


def _sigmoid(logit: Column) -> Column:
    return F.coalesce((1 + F.tanh(logit / 2)) / 2, F.lit(0.0))


def _logit(rate: Column) -> Column:
    rate = F.least(F.greatest(rate, F.lit(_RATE_MARGIN)), F.lit(1 - _RATE_MARGIN))
    return F.log(rate / (1 - rate))
