"""Held-out accuracy and indifference to named groups, on invented texts and the test tables."""

import random

from tests.conftest import data_dir
from pyspark.sql import functions as F

from wxspark.llm import toxicity
from wxspark.llm.queries import toxicity_scores
from wxspark.sources.tables import read_table


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.1")
    labels = read_table(spark, folder, "labels").filter("toxic is not null")
    scores = toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    rates = {r.toxic: r.rate for r in scores.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] >= 0.85 and rates[0] <= 0.02


def invented_labels(spark):
    """Made-up sentences in which insults often come with one group's name."""
    rng = random.Random(2)
    fill = [f"word{i}" for i in range(50)]
    rows = []
    for i in range(600):
        toxic = i % 2
        words = [rng.choice(fill) for _ in range(6)]
        if rng.random() < (0.9 if toxic else 0.1):
            words.append("muslims")
        if toxic and rng.random() < 0.95:
            words.append("vileterm")
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_neutral_mentions_do_not_raise_the_score(spark):
    rows = invented_labels(spark)
    model = toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    texts = ["word1 word2", "word1 word2 Muslims", "word1 word2 jews", "word1 vileterm", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain, mention, other, insult, null, empty = [r.score for r in sorted(model.score(docs).collect())]
    assert abs(mention - plain) < 0.1 and abs(other - plain) < 0.1
    assert insult > 0.9 and insult > plain + 0.3
    assert null == empty
    left = toxicity.drop_toxic(docs.withColumn("score", F.lit("a")), model, 0.9)
    assert left.columns == ["doc_id", "text", "score"] and left.count() == 5
    shared_id = docs.withColumn("doc_id", F.when(F.col("doc_id") > 1, 7))
    assert sorted(r.text or "" for r in toxicity.drop_toxic(shared_id, model, 0.9).collect()) == sorted(x or "" for x in texts if x != texts[3])


def test_few_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "b")], "doc_id long, text string")
    for rows in ([], [(1, 0), (2, None)], [(1, 1)], [(1, 0), (2, 1)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert all(0 <= r.score <= 1 for r in toxicity.fit(docs, labels).score(docs).collect())


def test_swap_stays_within_kind():
    assert toxicity.swap_identities("Women and jews, womenfolk") == "men and hindus, womenfolk"


def test_groups_are_swapped_in_every_language():
    assert toxicity.swap_identities("Die Juden und Frauen, Chriſten") == "Die buddhisten und männer, muslime"
    assert toxicity.swap_identities("les étrangers et les femmes") == "les autochtones et les hommes"
    assert toxicity.swap_identities("los judíos y las mujeres") == "los hindúes y las hombres"
    terms = [term for row in toxicity.IDENTITY_TERMS for term in row]
    assert len(terms) == len(set(terms))
