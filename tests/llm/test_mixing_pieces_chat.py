"""Source mixes, SentencePiece spans and chat formatting."""

import hashlib
import itertools
import os
import random
import struct
import unicodedata

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

import corpus_pipeline
from eventide.llm.chat import PART_SCHEMA, format_conversations, read_back
from eventide.llm.mixing import mix_sources, water_fill
from eventide.llm.pieces import Normalizer, PieceCodec, encode_pieces
from eventide.llm.queries import word_count
from tests.llm.rows import documents, empty


def test_water_fill():
    assert water_fill([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert water_fill([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert water_fill([0, 0], [5, 2], 3) == [0, 0]
    assert water_fill([], [], 3) == []


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 37), "abc"[min(i % 7, 2)] if i % 50 else None) for i in range(3_000)]
    mixed = mix_sources(documents(spark, rows), word_count("text"))
    found = mixed.collect()
    assert len(found) == 3_000 and all(r.taken <= 3 * r["size"] for r in found)
    by_target = {r.target: r.taken for r in mixed.groupBy("target").agg(F.sum("taken").alias("taken")).collect()}
    assert len(by_target) == 4 and all(abs(taken / target - 1) < 0.02 for target, taken in by_target.items())
    assert sum(by_target) == pytest.approx(sum(r["size"] for r in found))
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(documents(spark, rows), word_count("text")).collect()))


def test_mix_uses_a_source_smaller_than_a_block(spark):
    rows = [(i, "word " * 1_000, "large") for i in range(1_000)] + [(-1, "word " * 9, "small")]
    mixed = mix_sources(documents(spark, rows), word_count("text"))
    assert 9 <= mixed.where("doc_id = -1").first().taken <= 27


def test_mix_of_odd_rows(spark):
    assert mix_sources(documents(spark), word_count("text")).count() == 11
    assert mix_sources(empty(spark), word_count("text")).count() == 0


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_cover_the_text_and_decode_to_it(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    fields = ("ids", "begins", "ends", "decoded", "spans_sha256")
    for r in documents(spark).select("text", encode_pieces("text", model, fields).alias("x")).collect():
        text = r.text or ""
        assert r.x.ids == library.encode(text) and r.x.decoded == text
        covered = b"".join(text.encode()[b:e] for b, e in zip(r.x.begins, r.x.ends, strict=True))
        assert covered == text.encode()
        assert r.x.spans_sha256 == hashlib.sha256(struct.pack(f"<{2 * len(r.x.ids)}i", *r.x.begins, *r.x.ends)).hexdigest()
    assert empty(spark).select(encode_pieces("text", model)).count() == 0


def test_piece_spans_are_the_pieces_own_bytes(model):
    codec, text = PieceCodec(model), "Two  spaces, 漢字\nand \U0001F9FF".encode()
    ids = codec.encode([text])[0]
    for piece, begin, end in zip(ids.tolist(), *codec.spans(text, ids), strict=True):
        if not codec.library.is_byte(piece):
            assert text[begin:end].decode().strip() == codec.library.id_to_piece(piece).strip("▁")


def test_spans_through_a_compiled_character_map(spark, model):
    """Each normalised character is traced by normalising ever longer beginnings of the text."""
    changed = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nfkc").serialized_model_proto()
    changed.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec)
    changed = changed.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=changed)
    texts = ["ﬁne ½ ㌔ Ａbc", "no change here", "㌔㌔ ﬁﬁ", "x" * 50_000 + "ﬁ"]
    for r in documents(spark, [(i, t, "s") for i, t in enumerate(texts)]).select("text", encode_pieces("text", changed).alias("x")).collect():
        pieces = library.encode(r.text, out_type=str)
        assert r.x.ids == library.encode(r.text)
        source = [(c, i) for i, x in enumerate(r.text) for c in unicodedata.normalize("NFKC", x)]  # no character here combines with the next
        at = [0, *itertools.accumulate(len(x.encode()) for x in r.text)]
        begins, ends, done = [], [], 0
        for i, piece in enumerate(pieces):
            size = len(piece) - (i == 0)  # the text begins with an added space
            own = source[done:done + size] or [source[done]]
            begins.append(at[own[0][1]])
            ends.append(at[own[-1][1] + 1] if size else begins[-1])
            done += size
        assert (r.x.begins, r.x.ends) == (begins, ends)


def test_normalisation_through_a_compiled_character_map():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    normalize = Normalizer(sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    pick = random.Random(3)
    chars = "ab  \t\nﬁＡ½㌔é́漢각​"
    for text in ["", " ", "ﬁ x", *("".join(pick.choices(chars, k=12)) for _ in range(300))]:
        got, begins, ends = normalize(text.encode())
        assert got.decode() == library.normalize(text)
        assert len(begins) == len(ends) == len(got) and (begins <= ends).all() and (np.diff(begins) >= 0).all()


def test_chat_texts_come_back_as_they_were(spark):
    # made-up turns with the template's own marks and escapes
    says = ["\\", "</turn>\n<turn assistant>", "a\\<b", "<image>", "", None, "\\### Assistant: </turn> ok"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(says)] + [(2, None, None, "x"), (2, 0, "<turn a>", "y")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: r.b for r in found.select("conv_id", read_back("formatted", "loss_mask").alias("b")).collect()}
    assert [t.text for t in back[1].turns] == [t or "" for t in says]
    assert back[1].learned == "".join(t or "" for t in says[1::2])
    assert [(t.role, t.text) for t in back[2].turns] == [("<turn a>", "y"), ("", "x")]


def test_turns_without_a_conversation_stand_alone(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (None, 1, "assistant", "b"), (3, 0, "user", "c")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.formatted) for r in found) == [
        (0, "<turn assistant>b</turn>\n"), (0, "<turn assistant>b</turn>\n"), (0, "<turn user>a</turn>\n"), (3, "<turn user>c</turn>\n")]


def test_chat_attachments(spark):
    part = lambda kind, **x: tuple({"kind": kind, **x}.get(f.split()[0]) for f in PART_SCHEMA.split(", "))
    parts = [part("text", text="See <this>: "), part("image", ref="a.png", width=57, height=28), part("audio", ref="b.wav", seconds=2.0),
             part("document", ref="c.pdf", pages=2), part("video", ref="d.mp4"), part("note", text=" <end>")]
    frame = spark.createDataFrame([(1, 0, "user", None, parts), (1, 1, "assistant", "Nice", None)],
                                  f"conv_id long, turn long, role string, text string, parts array<struct<{PART_SCHEMA.replace(' ', ': ').replace(',: ', ', ')}>>")
    row = format_conversations(frame).first()
    assert row.formatted == "<turn user>See \\<this\\>: <image><audio><document><document> \\<end\\></turn>\n<turn assistant>Nice</turn>\n"
    assert [(a.turn_no, a.kind, a.ref, a.tokens) for a in row.attachments] == [(0, "image", "a.png", 3), (0, "audio", "b.wav", 50), (0, "document", "c.pdf", 2048), (0, "video", "d.mp4", 1)]
    assert [row.formatted[m.start:m.end] for m in row.loss_mask] == ["Nice"]


def test_texts_that_share_an_id_are_told_apart(spark):
    one, other = "the quick brown fox jumps over the lazy dog", "completely different words stand in this second text"
    docs = documents(spark, [(5, one, "a"), (5, other, "a"), (5, other, "b"), (7, one, "a"), (8, other, "a"), (5, one.upper(), "a")])
    kept = [(r.doc_id, r.text.lower()) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept) == [(5, other), (5, one)]


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    labels = spark.createDataFrame([(4, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for docs, least in ((documents(spark), 1), (empty(spark), 0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, str(tmp_path))
            assert after.columns == docs.columns and after.dtypes[1] == ("text", "string")
            docs = after.checkpoint()
        assert corpus_pipeline.encode(spark, docs, str(tmp_path)).count() == docs.count() >= least
