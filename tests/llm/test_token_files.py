"""Token files written and read back equal the ids of the whole texts, in document order."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loanbook.llm import token_files
from loanbook.llm.storage import fresh_folder

END = 2


@pytest.mark.parametrize("file_ids", [1 << 25, 3000])
def test_round_trip(spark, documents, words, file_ids):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, words(i % 50, i)) for i in range(200)] + [(-5, "日本語 é"), (500, None), (501, ""), (502, words(20_000, 1))]
    random.Random(0).shuffle(rows)
    files = token_files.write_tokens(documents(rows), "doc_id", "text", path, END, fresh_folder(spark, "tokens"), file_ids)
    read = {r.doc_id: r for r in token_files.read_tokens(files).collect()}
    assert len(read) == len(rows)
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        assert np.frombuffer(read[doc_id].tokens, "<u4").tolist() == ids and read[doc_id].start == start
        start += len(ids)


def test_null_and_repeated_ids_and_no_rows(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = documents([(3, "b"), (None, "a"), (3, "b")])
    files = token_files.write_tokens(rows, "doc_id", "text", path, END, fresh_folder(spark, "tokens"))
    assert [(r.doc_id, r.start) for r in token_files.read_tokens(files).orderBy("start").collect()] == [
        (None, 0), (3, 2), (3, 4)]
    files = token_files.write_tokens(documents([]), "doc_id", "text", path, END, fresh_folder(spark, "tokens"))
    assert token_files.read_tokens(files).count() == 0


def test_mixed_documents_are_written_in_random_order(documents):
    """Neither by id nor with the copies of a document side by side."""
    rows = documents([(i, f"text {i}") for i in range(100)]).selectExpr("*", "explode(array(1, 2, 3)) as copy")
    read = corpus_pipeline.encode_tokens(rows.sparkSession, rows, "").orderBy("start").collect()
    ids = [r.doc_id for r in read]
    assert sorted(ids) == sorted([*range(100)] * 3)
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 20 and sum(a < b for a, b in zip(ids, ids[1:])) < 200
