import numpy as np
import pytest

from tastemap.llm import queries, toxicity
from tastemap.llm.tables import read_corpus_table
from tastemap.sources.tables import create_small_table, table_path
from tests.llm.corpus import documents, odd_rows, generate_text
from tests.support import rows, sample_data


def test_detects_unlabelled_toxic_documents(spark):
    # A quarter of the documents contain synthetic insults, and a third of those are labelled.
    def make_text(i):
        insults = (
            f" Grumbloth{'aeiou'[i % 5]}! snarfwit grumbloths" if i % 4 == 0 else ""
        )
        return generate_text(i, 30 + i % 60) + insults

    input_rows = [(i, make_text(i)) for i in range(600)] + odd_rows(1000)
    docs = documents(spark, input_rows)
    model = toxicity.fit_classifier(
        docs, docs.filter("doc_id % 12 = 0 AND doc_id < 600"), 0.25
    )
    scores = rows(toxicity.score_documents(docs, model))
    assert len(scores) == len(input_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [i for i, score in scores if score >= 0.5] == list(range(0, 600, 4))
    assert dict(scores)[1000] == dict(scores)[1001]


def make_toxic_corpus():
    # Every fifth document contains synthetic insults.
    return [
        (i, generate_text(i, 30 + i % 60) + " snarfwit grumbloths" * (i % 5 == 0))
        for i in range(1000)
    ]


def test_near_duplicates_of_long_toxic_text_do_not_evict_vocabulary_terms(spark):
    # Use enough synthetic words that term indices overflow a 16-bit integer.
    toxic_text = " ".join(f"{i:05d}rant" for i in range(12_000))
    near_duplicates = [(2000 + i, f"{toxic_text} edit{i}") for i in range(30)]
    docs = documents(spark, make_toxic_corpus() + near_duplicates)
    train_docs = docs.filter("doc_id >= 200")
    positive_docs = train_docs.filter("doc_id % 10 = 0 OR doc_id >= 2000")
    model = toxicity.fit_classifier(train_docs, positive_docs, 190 / 830)
    scores = rows(toxicity.score_documents(docs.filter("doc_id < 200"), model))
    assert [i for i, score in scores if score >= 0.5] == list(range(0, 200, 5))
    assert len(model.terms) > 36_000


def test_duplicate_toxic_documents_count_once(spark, tmp_path):
    def score_with_duplicates(n_duplicates):
        data_dir = str(tmp_path / str(n_duplicates))
        # The insult is synthetic.
        duplicates = [
            (2000 + i, generate_text(2000, 1500) + " blatherskog")
            for i in range(n_duplicates)
        ]
        labels = [(i, int(i % 5 == 0)) for i in range(0, 1000, 2)] + [
            (i, 1) for i, _ in duplicates
        ]
        docs = documents(spark, make_toxic_corpus() + duplicates)
        docs.write.parquet(table_path(data_dir, "documents"))
        labels_df = create_small_table(spark, labels, "doc_id long, toxic int")
        labels_df.write.parquet(table_path(data_dir, "labels"))
        held_out = queries.toxicity_scores(spark, data_dir).filter(
            "held_out AND doc_id < 1000"
        )
        return rows(held_out, "doc_id", "predicted", "score")

    results = score_with_duplicates(400)
    assert [i for i, predicted, _ in results if predicted] == [
        i for i, *_ in results if i % 5 == 0
    ]
    assert [row[2] for row in results] == pytest.approx(
        [row[2] for row in score_with_duplicates(4)]
    )


def test_negative_class_risk_stays_non_negative():
    """Each positive has a unique term, so an uncorrected risk estimate would be unbounded below."""
    features = toxicity.FeatureMatrix(220, np.arange(20), np.arange(20), np.ones(20))
    is_positive = np.arange(220) < 20
    losses = -np.log1p(
        -features.chances(*toxicity.train(features, is_positive, 0.3, 20))
    )
    assert losses[~is_positive].mean() - 0.3 * losses[is_positive].mean() > -0.02


def test_scores_equal_prior_without_training_data(spark):
    empty_docs = documents(spark, [])
    model = toxicity.fit_classifier(empty_docs, empty_docs, 0.1)
    assert toxicity.score_documents(empty_docs, model).isEmpty()
    scores = rows(
        toxicity.score_documents(documents(spark, [(1, "some text"), (2, None)]), model)
    )
    assert scores == [(1, pytest.approx(0.1)), (2, pytest.approx(0.1))]


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_held_out_f1_score_on_sample_documents(spark, scale, least):
    data_dir = sample_data(scale)
    scored = queries.toxicity_scores(spark, data_dir).filter("held_out")
    outcomes = rows(
        scored.join(read_corpus_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= least
