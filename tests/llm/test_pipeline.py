from collections import Counter

import corpus_pipeline
from tastemap.sources.tables import table_path
from tastemap.sources.workspace import materialize
from tests.llm.corpus import documents, odd_rows, generate_text, words
from tests.support import rows

# A published test number, not a real card.
CARD_NUMBER = "4111111111111111"


def test_each_stage_processes_previous_stage_output(spark):
    input_rows = [
        (i, f"{generate_text(i, 250)} {CARD_NUMBER}", "xx", "abc"[i % 3])
        for i in range(60)
    ]
    input_rows += [(70, "too short"), (71, input_rows[0][1] + " kalo"), *odd_rows(1000)]
    docs = documents(spark, input_rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1] if outputs else docs, "")))
    assert all(df.dtypes == docs.dtypes for df in outputs[:-1])

    filtered, deduplicated, pseudonymized, mixed = (
        rows(df, "doc_id", "text") for df in outputs[:-1]
    )
    assert [i for i, _ in filtered] == [*range(60), 71, 1003, 1004, 1005, 1006]
    assert deduplicated == [row for row in filtered if row[0] != 71]
    pseudonym = words(pseudonymized[0][1])[-1]
    assert pseudonym != CARD_NUMBER and pseudonymized == [
        (i, t.replace(CARD_NUMBER, pseudonym)) for i, t in deduplicated
    ]
    assert set(mixed) <= set(pseudonymized) and max(Counter(mixed).values()) == 2
    assert rows(outputs[-1].filter("piece = 0"), "doc_id") == [(i,) for i, _ in mixed]


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
