"""Tests for the text classifier's held-out accuracy and the shrinkage of per-site quality rates."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from earshot.llm import queries
from earshot.llm.corpus import read_table
from earshot.llm.quality import classify_quality, extract_host_and_path
from tests.compare import rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, quality int")


def make_site_documents(spark, sites: list[tuple]):
    """Classify one document per (host, path, label) and return the results keyed by doc_id.

    All documents have identical text, so only the site affects their scores.
    """
    doc_rows = [
        (i, "The same words.", host, path) for i, (host, path, _) in enumerate(sites)
    ]
    docs_df = spark.createDataFrame(
        doc_rows, "doc_id long, text string, host string, path string"
    )
    labels_df = make_labels_df(spark, ((i, site[2]) for i, site in enumerate(sites)))
    return {
        row.doc_id: row
        for row in classify_quality(docs_df, labels_df, "host", "path").collect()
    }


def test_sparse_site_rates_shrink_toward_host_and_corpus_rates(spark, large_scale):
    sites = [(host, "a", None) for host in ("good", "bad", "sparse", "new", None)]
    sites += [("good", "spam", None), ("good", None, None)]
    sites += [("good", "a", 1)] * 200 + [("good", "spam", 0)] * 40
    sites += [("bad", "a", 0)] * 100 + [("sparse", "a", 0)]
    good, bad, sparse, new, null_host, spam, null_path = map(
        make_site_documents(spark, sites).get, range(7)
    )
    assert len({row.text_score for row in (good, bad, sparse, new)}) == 1
    assert bad.score < 0.05 < sparse.score < new.score < 0.95 < good.score
    assert (
        new.path_rate
        == pytest.approx(null_host.path_rate)
        == pytest.approx(200 / 341, abs=0.01)
    )
    assert spam.host_rate == good.host_rate and not spam.keep and good.keep
    assert null_path.path_rate == null_path.host_rate


def test_estimates_prior_weight_from_data(spark):
    # Rates drawn from Beta(6, 2) imply a prior weight (pseudo-count) of eight documents.
    rng = np.random.default_rng(0)
    sites = [("few", None, 0)] * 9
    for host, rate in enumerate(rng.beta(6, 2, 400)):
        sites += [(str(host), None, int(label)) for label in rng.random(30) < rate]
    assert make_site_documents(spark, sites)[0].host_rate == pytest.approx(
        8 * 0.75 / (8 + 8), abs=0.05
    )


def test_site_rates_match_leave_one_out_reference(spark, monkeypatch):
    monkeypatch.setattr("earshot.llm.quality._prior_weights", lambda sites: (3.0, 2.0))
    rng = random.Random(0)
    sites = [
        (rng.choice("abcdef"), rng.choice("xyz"), rng.randrange(2)) for _ in range(60)
    ]
    corpus_rate = sum(label for *_, label in sites) / len(sites)
    for doc_id, row in make_site_documents(spark, sites).items():
        other_sites, rates = sites[:doc_id] + sites[doc_id + 1 :], [corpus_rate]
        for depth, prior_weight in ((1, 3.0), (2, 2.0)):
            labels = [
                site[2] for site in other_sites if site[:depth] == sites[doc_id][:depth]
            ]
            rates.append(
                (sum(labels) + prior_weight * rates[-1]) / (len(labels) + prior_weight)
            )
        text_odds, corpus_odds, path_odds = (
            p / (1 - p) for p in (row.text_score, corpus_rate, rates[2])
        )
        expected = (*rates[1:], 1 / (1 + corpus_odds / text_odds / path_odds))
        assert (row.host_rate, row.path_rate, row.score) == pytest.approx(expected)


def test_rejects_low_quality_text_among_edge_case_rows(spark):
    # Synthetic low-quality text has either symbols after every word or a single repeated word.
    rng = random.Random(0)
    text_factories = [
        *[lambda: generate_text(rng, rng.randint(30, 300))] * 4,
        lambda: "### ".join(words(rng, rng.randint(30, 300))),
        lambda: " ".join(words(rng, 1) * rng.randint(30, 300)),
    ]
    input_rows, texts = make_edge_case_rows(
        [text_factories[i % 6]() for i in range(360)]
    )
    labels = [(i, int(i % 6 < 4)) for i in range(240)] + [
        (0, 0),
        (1, None),
        (2, 5),
        (None, 1),
    ]
    docs_df = make_documents_df(spark, input_rows, clashing=True)
    scored_df = classify_quality(
        docs_df, make_labels_df(spark, labels), F.lit(None).cast("string"), "site"
    )
    scores = {row.doc_id: row for row in scored_df.collect()}
    assert scores.keys() == texts.keys() and all(
        0 <= row.score <= 1 for row in scores.values()
    )
    assert [scores[i].keep for i in range(240, 360)] == [
        i % 6 < 4 for i in range(240, 360)
    ]
    assert all(
        scores[i].score == 0 for i, text in texts.items() if not (text or "").strip()
    )


def test_handles_empty_inputs(spark):
    def classify(doc_rows, labels):
        return classify_quality(
            make_documents_df(spark, doc_rows, True),
            make_labels_df(spark, labels),
            "host",
            "site",
        )

    assert classify([], [(1, 1)]).collect() == []
    assert (
        rows(classify([(1, "words"), (2, "more")], []).select("score", "keep"))
        == [(0.5, True)] * 2
    )


def test_extracts_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/en/1?x=/y/",
        "http://example.org/page",
        "not a url",
        None,
    ]
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    expected = [
        ("example.org", "en"),
        ("example.org", None),
        (None, None),
        (None, None),
    ]
    assert rows(urls_df.select(*extract_host_and_path("url"))) == expected


def test_held_out_accuracy_on_sample(spark, sample):
    docs_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    scored_df = queries.classify_quality_by_source(
        docs_df, labels_df.filter("doc_id % 3 <> 0")
    )
    held_out_rows = scored_df.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).collect()
    assert np.mean([row.keep == row.quality for row in held_out_rows]) > 0.98
    assert queries.quality_scores(spark, sample).count() == docs_df.count()
