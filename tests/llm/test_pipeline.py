"""All stages together, from raw documents to tokens, on small made-up texts."""

import os

import corpus_pipeline
from tests.llm.test_operators import ODD, changed, prose


def write_tables(spark, folder, docs, labels, tests):
    tables = {"documents": (docs, "doc_id long, text string, lang string, score string, tokens string"),
              "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": (tests, "item_id int, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_stages_drop_what_they_reject_and_keep_the_rest(spark, scratch_dir):
    texts, labels = {}, []
    for k in range(240):
        # Every third text shouts, which is poor style; every third one insults its reader.
        kind = k % 3
        text = prose(k)
        texts[k] = (text, text.upper().replace(" ", "!! "), text.replace(" s", " fool s") + " fool")[kind]
        labels.append((k, int(kind != 1), int(kind == 2)))
    texts[1000], texts[1001], texts[1002] = prose(0), changed(prose(3, 60), [59]), prose(900) + " " + prose(901, 30)
    texts |= {2000 + k: text for k, text in enumerate(ODD)}
    write_tables(spark, scratch_dir, [(k, text, "en", "x", None) for k, text in texts.items()], labels,
                 [(1, prose(901, 30)), (2, None)])
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    plain = {k for k in rows if k < 2000}
    assert {k for k in plain if k < 240} | {k - 1000 for k in plain & {1000}} | {3 for k in plain & {1001}} == {
        k for k in range(240) if k % 3 == 0}
    assert len(plain) == 80 and 1002 not in rows
    assert all(row.text == (texts[k] or "") and row.n_tokens * 4 == len(row.token_ids) for k, row in rows.items())


def test_empty_tables_pass_all_stages(spark, scratch_dir):
    write_tables(spark, scratch_dir, [], [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
