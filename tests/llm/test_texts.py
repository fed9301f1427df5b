"""Personal data, pieces, archives and token files: brute force and exact round trips on made-up input."""

import io
import os
import random
import re
import struct

import numpy as np
import pytest
import sentencepiece
import zstandard

from circula.llm.batches import arrow_uri
from circula.llm.personal_data import KINDS, find_personal_data, find_spans, luhn, mask_personal_data, pattern_spans, trained_weights
from circula.llm.pieces import Codec, decode_documents, default_model, encode_documents
from circula.llm.token_files import count_document_tokens, document_lengths, encoding
from circula.llm.warc import ArchiveWriter, frames, parse, read_archives, record, train_dictionary, write_archives

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def test_patterns_equal_plain_expressions():
    rnd = random.Random(6)
    parts = ["1.2.3.4", "+1 (706) 555-0134", "4111 1111 1111 1111", "a.b@c.example", "@", ".", "-", " ", "+", "7", "(", ")", "é", "x", "\n", "0000", "255"]
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(1, 9)))
        assert pattern_spans(text) == plain_spans(text), text


def test_other_forms_are_added_and_numbers_left_alone(spark):
    weights = trained_weights()
    added = {"call (706) 555-0134 now": "phone", "ann (at) site (dot) org": "email", "ref 30 4111111111111111 x": "card"}
    for text, kind in added.items():
        base, spans = find_spans(text, weights)
        assert not base and [s[2] for s in spans] == [kind]
    for text in ("on 2024-08-06 10:22", "v 2.0.1", "ISBN 978-3-16-148410-0", "id 9807915762804490", "meet @ noon", ""):
        assert find_spans(text, weights) == ([], [])
    docs = spark.createDataFrame([(1, "mail a@b.co or +1 (706) 555-0134."), (2, None), (2, "")], "doc_id long, text string").selectExpr("*", "1 as spans")
    assert sorted(r.text or "" for r in mask_personal_data(docs).collect()) == ["", "", "mail <email> or <phone>."]
    assert sorted(r.spans for r in find_personal_data(docs).collect()) == ["", "", "email:5:11,phone:15:32"]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_numbers_beside_pattern_spans_are_found():
    weights = trained_weights()
    # Made-up numbers and addresses.
    phone, address, abroad, local = "+1 (826) 555-4081", "190.137.223.204", "+44 20 7946 0958", "(020) 555-0134"
    for parts in ([(phone, "phone"), (address, "ip")], [(address, "ip"), (phone, "phone")], [(local, "phone"), (abroad, "phone")],
                  [(local, "phone"), (address, "ip"), (local, "phone")], [("ann (at) site (dot) org", "email"), (local, "phone"), (address, "ip")]):
        text, want = "", []
        for value, kind in parts:
            text += " " * bool(text)
            want.append((len(text), len(text) + len(value), kind))
            text += value
        assert find_spans(text, weights)[1] == want, text
    for gap in range(100, 150):  # a number at the edge of what is searched around a spoken "at"
        text = f"ann (at) site (dot) org {'x' * gap} (020) 555-0134"
        assert [text[a:b] for a, b, _ in find_spans(text, weights)[1]] == ["ann (at) site (dot) org", local]
    assert find_spans(f"2024-08-06 {address}", weights)[1] == [(11, 26, "ip")]


ODD = ["", " ", "  a  b ", "a\n\nb", "日本 🎉 é", "\x00", "x" * 3000, "one two two three. One!", "ünï cödé words  and more"]


def test_pieces_round_trip_and_parity(spark):
    docs = spark.createDataFrame([*enumerate(ODD), (None, None)], "doc_id long, text string").selectExpr("*", "1 as tokens")
    peer = sentencepiece.SentencePieceProcessor(model_file=default_model())
    coded = encode_documents(docs, default_model())
    for r in coded.collect():
        assert r.agrees and r.restored and r.tokens == peer.encode(ODD[r.doc_id] if r.doc_id is not None else "")
    back = {r.doc_id: r.text for r in decode_documents(coded, default_model()).collect()}
    assert [back[i] for i in range(len(ODD))] == ODD and back[None] == ""
    assert encode_documents(docs.limit(0), default_model()).collect() == []


@pytest.mark.parametrize("trims", [0, 1])
def test_unigram_model_with_byte_fallback(trims):
    # A tiny model written by hand: pieces with scores, and all byte pieces.
    def message(*fields):
        out = b""
        for number, value in fields:
            if isinstance(value, float):
                out += bytes([number << 3 | 5]) + struct.pack("<f", value)
            elif isinstance(value, int):
                out += bytes([*([number << 3] if number < 16 else [number << 3 & 127 | 128, number >> 4]), value])
            else:
                out += bytes([number << 3 | 2]) + (bytes([len(value)]) if len(value) < 128 else bytes([len(value) & 127 | 128, len(value) >> 7])) + value
        return out

    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{i:02X}>", 0.0, 6) for i in range(256)),
              *((p, s, 1) for p, s in [("▁", -3.0), ("a", -4.0), ("b", -4.5), ("ab", -5.0), ("▁a", -4.2), ("▁ab", -7.5), ("ba", -5.5)])]
    data = b"".join(message((1, message((1, p.encode()), (2, s), (3, t)))) for p, s, t in pieces)
    data += message((2, message((3, 1), (35, 1))), (3, message((3, 1), (4, trims))))
    codec, peer = Codec(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    texts = ["ab ba aab", "abba é ab", "b", "  a", "\na b\n", "  \n a  b \n  ", "\ta\t", "\u00a0a \u00a0b\u00a0", " ", "", "a\n b \n", "▁a ab"]
    ids, offsets, agrees = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == peer.encode(texts) and agrees.all()
    assert codec.decode(ids, offsets) == [codec.normalize(t).replace("▁", " ") for t in texts]
    assert trims or codec.decode(ids, offsets)[:-1] == texts[:-1]


def test_archive_round_trip_and_damage(spark, tmp_path):
    page = "<p>made-up page</p>" * 80
    rows = [(1, "http://a/ x", page), (2, None, page), (9, "u", page), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "é" * 400_000), (7, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as payload", "1 as digest").repartition(2)
    files = write_archives(pages, f"file://{tmp_path}/w", archive_bytes=2000)
    got = {r.record_id: r for r in read_archives(files, with_payload=True).collect()}
    assert len(got) == len(rows) and not any(r.problem for r in got.values())
    for number, _, html in rows:
        r, whole = got[f"<urn:page:{number}>"], (html or "").encode()
        assert r.payload_bytes == len(whole)
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:9>") if number in (1, 2) else ("response", None))
        assert bytes(r.payload) == (b"" if number in (1, 2) else whole)
    assert read_archives(write_archives(pages.limit(0), f"file://{tmp_path}/none")).collect() == []


@pytest.mark.parametrize("dictionary", [b"", None])
def test_frames_headers_and_lengths_are_checked(dictionary):
    records = [record(i, "u", f"payload {i} ".encode() * 50) for i in range(300)]
    out = io.BytesIO()
    writer = ArchiveWriter(out, train_dictionary(records) if dictionary is None else dictionary)
    for r in records:
        writer.add(r)
    assert list(frames(io.BytesIO(out.getvalue()))) == records
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(frames(io.BytesIO(out.getvalue()[:-5])))
    good = records[0]
    assert parse(good).problem is None
    assert parse(good[:-1]).problem == "length" and parse(b"x" + good).problem == "version"
    assert parse(good.replace(b"WARC-Date", b"WARC-Other")).problem == "missing warc-date"
    assert parse(good.replace(b"payload 0 ", b"payload 9 ")).problem == "payload digest"


def test_token_counts_at_every_block_size(spark, tmp_path):
    rnd = np.random.default_rng(1)
    want = []
    for name, size in [("a", 0), ("b", 1), ("c", 700), ("d", 900)]:
        ids = rnd.integers(0, 300, size).astype("<u2")
        ids[rnd.random(size) < 0.02] = 999
        if name == "d":
            ids[300:800] = 7  # one document over many blocks
            ids[-1] = 999
        (tmp_path / f"{name}.bin").write_bytes(ids.tobytes())
        parts = "".join("|" if i == 999 else "x" for i in ids).split("|")
        want += [(name, i, len(p), i < len(parts) - 1) for i, p in enumerate(parts) if i < len(parts) - 1 or p]
    for block in (7, 64, 10_000):
        got = document_lengths(spark, f"file://{tmp_path}", 999, block_tokens=block, read_tokens=50).collect()
        assert sorted((r.file[-5], r.document, r.n_tokens, r.complete) for r in got) == sorted(want)


def test_tokens_of_every_document_are_counted(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        coder = encoding(file.read())
    rows = [(i, t) for i, t in enumerate(ODD * 3)] + [(None, "one two"), (2**60, None), (7, "again"), (7, "again")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = count_document_tokens(spark, str(tmp_path)).select("doc_id", "n_tokens").collect()
    want = [(d, len(coder.encode_ordinary(t or ""))) for d, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_s3_paths_are_named_as_arrow_knows_them():
    assert [arrow_uri(p) for p in ("s3a://bucket/a b/c", "S3N://x/y", "s3://x", "hdfs://h:8020/a", "/tmp/a", "file:///a")] == [
        "s3://bucket/a b/c", "s3://x/y", "s3://x", "hdfs://h:8020/a", "/tmp/a", "file:///a"]


# Written forms that the field's training examples do not have.
KEPT_OUT = ["00DD dd dddd dddd", "(0dddd) dddddd", "0dddd-dddddd", "(Ddd)ddd-dddd", "00DD-ddd-ddddddd", "0dd/ddd dd dd", "0dd/dddddd"]


def test_other_written_forms_are_found_whole():
    # Made-up numbers and addresses.
    rnd, weights = random.Random(31), trained_weights()
    digits = lambda form: "".join(str(rnd.randrange(10)) if c == "d" else str(rnd.randrange(1, 10)) if c == "D" else c for c in form)
    values = [digits(form) for form in KEPT_OUT for _ in range(40)] + ["jo_b {at} mail {dot} site {dot} com"] * 40
    assert find_spans("ann at site dot org, 01 23 45 67 89", weights)[1] == [(0, 19, "email"), (21, 35, "phone")]
    whole = 0
    for value in values:
        found = [(a, b) for a, b, _ in find_spans(f"so {value} it is", weights)[1]]
        whole += found == [(3, 3 + len(value))]
        assert not found or found == [(3, 3 + len(value))], value  # never masked in part
    assert whole >= 0.9 * len(values)
    for text in ("on 12/05/2024 at noon", "2024-08-06 12:30", "pp. 101-150, 20 30 40 50", "look at example.com", "at 3.14159265", "978-3-16-148410-0", "1 234 567.00"):
        assert find_spans(text, weights)[1] == []
