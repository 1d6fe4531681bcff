"""Round trips of token stores, piece encoding and chats, and url verdicts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import SCHEMA, rows, with_clashing_columns
from yearcast.llm.chat_log import format_chats, read_chat, render_chat, unescape
from yearcast.llm.huffman import STEP, Code, code_lengths
from yearcast.llm.piece_encoding import decode_pieces, encode_pieces
from yearcast.llm.token_store import _byte_level_cache, read_token_store, write_token_store
from yearcast.llm.url_trust import Rule, judge_urls

ODD_TEXTS = ["a  b \n \n c  ", "  ", "\n", "x\u3000\u3000 y\u2019 \u00a0z", "<|endoftext|> x", "abcde" * 500, "\u00e9\u6f22" * 700, " " * 1300]
ODD_TEXTS += ["it's, l'été. a×, b÷. é', 's 'S'll don't'll,' x.y.z", "end<|endoftext|>, (a)b[c] $$$a$$$ ’, ’a. 9.5a,5", ".", "a.", "é."]


@pytest.fixture(scope="module")
def docs(spark):
    made = rows() + [(10_000 + i, text, "en") for i, text in enumerate(ODD_TEXTS)]
    return with_clashing_columns(spark.createDataFrame(made, SCHEMA)).cache()


def test_stored_tokens_are_those_of_the_tokenizer_in_document_order(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    before = 0
    found = {r.doc_id: r for r in read_token_store(spark, write_token_store(docs, path)).collect()}
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs.collect()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[doc_id].start, found[doc_id].ids) == (before, ids)
        before += len(ids)
    assert read_token_store(spark, write_token_store(docs.limit(0), path)).count() == 0


def test_a_word_is_encoded_once_whatever_mark_follows_it():
    cache = _byte_level_cache(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    data = np.frombuffer(" qwyrt qwyrt, qwyrt. qwyrt; qwyrt?! zé zé:".encode(), np.uint8)
    before = len(cache.known)
    cache.ids(data, np.array([0, len(data)]))
    assert len(cache.known) - before <= 7  # two words and five marks


@pytest.mark.parametrize("chunk", [300, 50_000])
def test_pieces_equal_the_library_however_texts_are_split(spark, docs, chunk):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(docs, path, chunk).cache()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: model.encode(t) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()} == texts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 40), max_size=3 * STEP), min_size=1, max_size=5))
def test_huffman_codes_decode_to_what_was_coded(sequences):
    ids = np.array([i for s in sequences for i in s], dtype=np.int64)
    lengths = code_lengths(np.bincount(ids, minlength=1))
    assert sum(2.0 ** -int(n) for n in lengths if n) <= 1
    counts = np.array([len(s) for s in sequences])
    code = Code(lengths)
    data, begins, checkpoints, marks = code.encode(ids, np.concatenate([[0], np.cumsum(counts)]))
    stretches = np.diff(marks)
    each = np.full(marks[-1], STEP)
    each[(np.cumsum(stretches) - 1)[stretches > 0]] = ((counts - 1) % STEP + 1)[stretches > 0]
    assert code.decode(data, checkpoints + 8 * np.repeat(begins[:-1], stretches), each).tolist() == ids.tolist()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a: b", ""]), st.text("\\#:</turn> \nx", max_size=30))))
def test_chats_read_back_as_written(messages):
    text, learned = render_chat(messages)
    assert read_chat(text) == messages
    assert [unescape(text[s["start"] : s["end"]]) for s in learned] == [t for role, t in messages if role == "assistant"]


def test_events_fold_into_final_messages(spark):
    # Made-up chat turns.
    log = [
        (1, 1, "message", 0, "user", "Hi"),
        (1, 3, "delta", 1, "assistant", " there"),
        (1, 2, None, 1, "assistant", "Hello"),
        (1, 5, "message", 2, "user", "Tell me mroe"),
        (1, 6, "edit", 2, "user", "Tell me more"),
        (1, 7, "message", 3, "assistant", "No"),
        (1, 8, "regenerate", 3, "assistant", "Su"),
        (1, 9, "delta", 3, "assistant", "re"),
        (2, None, "message", None, None, None),
        (None, 1, "message", 0, "user", "lost"),
    ]
    frame = spark.createDataFrame(log, "conv_id long, seq long, kind string, turn long, role string, text string")
    found = {r.conv_id: read_chat(r.formatted) for r in format_chats(frame).collect()}
    told = [("user", "Hi"), ("assistant", "Hello there"), ("user", "Tell me more"), ("assistant", "Sure")]
    assert found == {1: told, 2: [("", "")]}


def test_rules_decide_first_and_distrust_spreads_to_hosts_that_link_to_bad_ones(spark):
    link = lambda host: f'<a href="https://{host}/x">x</a>'
    pages = [
        (1, "http://Good.org/a?b", link("friend.net")),
        (2, "http://bad.com/de/1#x", ""),
        (3, "http://farm.info/", link("bad.com") * 3),
        (4, "http://friend.net", None),
        (5, None, None),
        (6, "no address", ""),
        (7, "http://x.bad.com/de/ok/1", ""),
    ]
    rules = [Rule("allow", "org", "/"), Rule("block", "com", "/de/"), Rule("allow", "bad.com", "/de/ok/")]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {i: r.verdict for i, r in found.items()} == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}
    assert (found[1].host, found[1].path, found[1].rule) == ("good.org", "/a", "org/")
    assert (found[7].rule, found[4].rule, found[5].host) == ("bad.com/de/ok/", None, "")


def test_codes_tell_two_hundred_thousand_ids_apart():
    draw = np.random.default_rng(3)
    ids = np.concatenate([np.arange(200_000), draw.zipf(1.3, 50_000) % 1000])
    code = Code(code_lengths(np.bincount(ids)))
    bounds = np.array([0, 130, len(ids)])
    data, begins, checkpoints, marks = code.encode(ids, bounds)
    starts = checkpoints + 8 * np.repeat(begins[:-1], np.diff(marks))
    sizes = [min(STEP, b - k) for a, b in zip(bounds[:-1], bounds[1:]) for k in range(a, b, STEP)]
    assert (code.decode(data, starts, np.array(sizes)) == ids).all()
