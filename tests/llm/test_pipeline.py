"""The whole pipeline on small tables, with odd rows among them."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
import rows
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import queries
from cohortlens.llm.tokenizing import tokenizer_json

LIKE_DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def written(spark, tmp_path, docs) -> str:
    full = [(i, t, ("en", "de", None)[k % 3], f"web-{k % 4}" if k % 7 else None, len(t or "")) for k, (i, t) in enumerate(docs)]
    spark.createDataFrame(full, LIKE_DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_stages_keep_what_is_clean_once_and_pack_it_whole(spark, tmp_path):
    # Made-up prose; the last three are a copy, a near copy and a text that the rules reject.
    prose = [(i, t) for i, t in rows.invented(120, 9) if t and 30 < len(rows.words_of(t)) < 300]
    long = max(prose, key=lambda d: len(d[1]))[1]
    docs = [*prose, (901, long + " "), (902, long + " Indeed."), (903, "# | # | #"), (904, None), (905, "")]
    folder = written(spark, tmp_path, docs)
    stage = queries.documents(spark, folder)
    kept = {}
    for name, function in corpus_pipeline.STAGES[:-1]:
        stage = corpus_pipeline.saved(function(spark, stage, folder), "stage")
        assert stage.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept[name] = [r.doc_id for r in stage.select("doc_id").collect()]
    assert not {903, 904, 905} & set(kept["quality rules"])
    assert len(set(kept["near copies"])) == len(kept["near copies"]) < len(kept["exact copies"]) + 1
    assert set(kept["source mixture"]) == set(kept["near copies"])
    assert len(kept["source mixture"]) > len(kept["near copies"])
    assert len({901, 902} & set(kept["near copies"])) <= 1

    library = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    sequences = defaultdict(list)
    for r in corpus_pipeline.packed(spark, stage, folder).collect():
        sequences[r.sequence_id].append((r.offset, np.frombuffer(r.ids, "<u4")))
    total = sum(len(ids) for parts in sequences.values() for _, ids in parts)
    assert total == sum(len(library.encode(r.text, add_special_tokens=False).ids) + 1 for r in stage.collect())


@pytest.mark.parametrize("docs", [[], [(None, None), (1, ""), (1, "a")]])
def test_nothing_worth_keeping(spark, tmp_path, docs):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, docs)).count() == 0
