"""Stages of the corpus pipeline on small documents made up for the test, odd rows included."""

import corpus_pipeline

LONG = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"term{i}" for i in range(60))
COLUMNS = "doc_id long, text string, source string, lang string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "s", None, len(t or "")) for i, t in rows], COLUMNS)


def test_one_document_of_each_group_of_near_duplicates_stays(spark):
    rows = [
        (3, LONG), (3, LONG), (5, LONG + " end"), (None, LONG), (None, OTHER), (None, OTHER), (7, "quite another text of its own here"),
        (3, "the same id on a text that nothing else resembles"), (8, None), (8, None), (9, ""),
    ]
    docs = documents(spark, rows)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(3, LONG), (None, OTHER), *rows[6:]]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_secrets_are_redacted_and_all_documents_stay(spark):
    docs = documents(spark, [(1, "password = hunter42xyz and more"), (2, None), (2, "plain words"), (None, "")])  # made-up credential
    kept = {(r.doc_id, r.text): r.n_chars for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert len(kept) == 4 and (2, "plain words") in kept
    assert not any("hunter42xyz" in (text or "") for _, text in kept)
    assert all(n == (None if text is None else len(text)) for (_, text), n in kept.items())
