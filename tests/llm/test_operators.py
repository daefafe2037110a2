"""The corpus operators against plain versions, on small rows made up for the tests."""

import difflib
import io
import math
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import (
    chunk_dedup, packing, page_templates, personal_data, rule_forest, source_mixture, token_files, tokens, vector_graph, warc,
)

WORDS = [f"w{i}" for i in range(3000)]
ODD = [None, "", "  \n", "one", "É é İ x\x1cy <|endoftext|>", "a " * 3000, "z" * 40000]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(60, 400)) for _ in range(40)]
    near = [" ".join("changed" if i == 30 else w for i, w in enumerate(t.split())) for t in texts[:15]]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "kept") for i, t in enumerate(texts + near + texts[:5] + ODD)]
    rows += [rows[3], (None, texts[8], "s1", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string").repartition(3)


def empty(docs):
    return docs.where("false")


def test_mixture_meets_targets_and_repeats(docs):
    rows = source_mixture.mix_sources(docs).collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 3
    assert math.isclose(sum({r.doc.source: r.target for r in rows}.values()), sum(r.size for r in rows))
    for source in {r.doc.source for r in rows}:
        own = [r for r in rows if r.doc.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own)
    again = source_mixture.mix_sources(docs.repartition(5)).collect()
    assert sorted((str(r.doc), r.copies) for r in rows) == sorted((str(r.doc), r.copies) for r in again)
    assert source_mixture.mix_sources(empty(docs)).count() == 0


def test_tokens_packing_and_files_round_trip(docs):
    path = tokens.tokenizer_path()
    plain = Tokenizer.from_file(path)
    ids = {(r.doc_id, r.text): plain.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    crc = lambda x: zlib.crc32(np.array(x, dtype="<u4").tobytes())
    packed = packing.pack_documents(docs, path).collect()
    assert sorted((str(r.doc_id), r.piece, r.ids_crc32) for r in packed) == sorted(
        (str(r.doc_id), k, crc((ids[r.doc_id, r.text] + [0])[at:at + 2048])) for r in docs.collect()
        for k, at in enumerate(range(0, len(ids[r.doc_id, r.text]) + 1, 2048)))
    assert sorted((str(r.doc_id), r.piece, bytes(r.ids)) for r in packed) == sorted(
        (str(r.doc_id), k, np.array((ids[r.doc_id, r.text] + [0])[at:at + 2048], "<u4").tobytes()) for r in docs.collect()
        for k, at in enumerate(range(0, len(ids[r.doc_id, r.text]) + 1, 2048)))
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    files = token_files.encode_to_files(docs, path).collect()
    assert sorted((str(r.doc_id), crc(np.frombuffer(r.ids, "<u4"))) for r in files) == sorted((str(d), crc(x + [2])) for (d, _), x in
        [((r.doc_id, r.text), ids[r.doc_id, r.text]) for r in docs.collect()])
    at = 0
    for r in sorted(files, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    assert packing.pack_documents(empty(docs), path).count() == 0 == token_files.encode_to_files(empty(docs), path).count()


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_bits_are_packed_and_unpacked(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint32)
    assert (token_files.unpack_bits(token_files.pack_bits(ids, bits), bits, len(ids)) == ids).all()


def test_damaged_archive_is_salvaged():
    records = [warc.page_record(i, None, b"<p>%d</p>" % i * 50, None, "2024-01-01T00:00:00Z") for i in range(9)]
    data = bytearray(b"".join(records))
    start = sum(map(len, records[:4]))
    data[start + 60:start + 70] = b"damage####"  # corrupted on purpose
    found = list(warc.read_records(io.BytesIO(bytes(data) + records[0][:40])))
    gaps = [(x.start, x.end) for x in found if x.fault]
    assert gaps == [(start, start + len(records[4])), (len(data), len(data) + 40)]
    assert [x.headers["warc-record-id"] for x in found if not x.fault] == [f"<urn:page:{i}>" for i in range(9) if i != 4]


def test_personal_data(spark):
    # Made-up contact data.
    texts = ["é a@b.c_x@d.com, +1 (784) 555-8120", "1.2.3.4.5 999.1.2.3", "4111 1111 1111 1111 and 4111111111111112", None, "1 " * 9000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_spans(rows, personal_data.train_classifier(rows))
    got = {r.doc.doc_id: [(x.kind, x.start, x.end) for x in r.base] for r in found.collect()}
    assert got == {0: [("email", 2, 7), ("email", 7, 15), ("phone", 17, 34)], 1: [("ip", 0, 7)], 2: [("card", 0, 19)], 3: [], 4: []}


def test_national_phones_and_addresses_are_redacted(spark):
    # Made-up contact data.
    texts = {"Ring 555-223-4567, 555.223.4567 or (555) 223-4567.": "Ring [phone], [phone] or [phone].",
             "Call us at 020 7946 0958; fax: 555-0123": "Call us at [phone]; fax: [phone]",
             "He lives at 12 Old Mill Road, near a@b.com": "He lives at [address], near [email]",
             "Call on 2024-01-15, 3.141.5926 or 200-300": "Call on 2024-01-15, 3.141.5926 or 200-300"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = personal_data.find_spans(rows, {}).select("doc.text", personal_data.redacted().alias("out")).collect()
    assert {r.text: r.out for r in got} == texts


def test_rules_keep_good_text_and_drop_symbols(spark):
    rng = random.Random(1)
    good = [(i, prose(rng, 200), 1) for i in range(150)]
    bad = [(i, " ".join(w + "###" for w in prose(rng, 200).split()), 0) for i in range(150, 180)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in good + bad] + [(900, None), (901, "a b c " * 90)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in good + bad] + [(5000, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in rule_forest.judge_documents(docs, rule_forest.fit_rules(docs, labels)).collect() if r.kept}
    assert len(kept & set(range(150))) >= 147 and len(kept - set(range(150))) <= 1
    assert rule_forest.fit_rules(docs, labels.where("false")) is None


def test_repeated_passages_leave_one_copy(spark):
    rng = random.Random(2)
    passage = prose(rng, 80)
    rows = [(i, f"{prose(rng, 50 + i)} {passage} {prose(rng, 40)}") for i in range(4)] + [(9, prose(rng, 90)), (10, None)]
    got = {r.doc_id: r for r in chunk_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1] and got[9].text == rows[4][1] and got[10].text == ""
    assert all(len(rows[i][1]) - len(got[i].text) > 0.6 * len(passage) for i in (1, 2, 3))


def test_only_passages_that_stand_elsewhere_are_removed(spark):
    rng = random.Random(3)
    texts = [prose(rng, 300) for _ in range(6)]
    for i in range(30):  # near copies with words of their own
        words = texts[i % 6].split()
        for j in range(rng.randint(10, 40), 300, 40):
            words[j] = f"only{i}at{j}"
        texts.append(" ".join(words))
    # Whole chunks of different texts, in an order that no text has.
    parts = []
    for text in texts[:6] * 4:
        data = text.encode()
        _, places, words = chunk_dedup.chunks(data)
        long = [k for k in range(1, len(words) - 1) if 6 <= words[k] < 12]
        k = rng.choice(long)
        parts.append(data[places[k]:places[k + 1]].decode().strip())
    texts.append(" ".join(parts))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in chunk_dedup.remove_repeated_passages(rows).collect()}
    out = " | ".join(r.text for r in got.values())
    assert all(w in out.split() for t in texts for w in t.split() if w.startswith("only"))
    assert got[36].text == texts[36]
    assert sum(r.n_removed for r in got.values()) > 500
    # All runs of words that were removed still stand somewhere.
    for i, text in enumerate(texts):
        left, words = got[i].text.split(), text.split()
        matcher = difflib.SequenceMatcher(None, words, left, autojunk=False)
        for tag, a, b, _, _ in matcher.get_opcodes():
            assert tag in ("equal", "delete")
            assert tag == "equal" or all(" ".join(words[k:k + 6]) in out for k in range(a, b - 5))


def test_page_text_is_the_article():
    html = ('<header>top</header><nav><a href="/">menu</a></nav><article><h1>A &amp; B</h1><p>one<b>two</b><br>three</p>'
            '<div class="comments">no</div></article><footer>end</footer><script>x = "</p>"</script>')
    assert page_templates.main_text(html, set()) == "A & B onetwo three"
    assert page_templates.main_text("", set()) == ""


@pytest.mark.parametrize("start, end", [
    ('<div class="layout-with-sidebar">', "</div>"), ('<div class="no-sidebar">', "</div>"), ("<form>", "</form>"),
    ('<main><div class="has-sidebar">', "</div></main>"), ('<form id="search"><main>', "</main></form>")])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_do_not_hide_the_article(start, end, tag):
    html = (f'<body>{start}<div class="sidebar">aside</div><{tag}><p>The text of the page.</p></{tag}>'
            f'<div class="related"><article class="teaser">other</article></div>{end}<footer>{"end " * 50}</footer></body>')
    html = html if tag == "article" else html.replace('<article class="teaser">other</article>', "other")
    assert page_templates.main_text(html, set()) == "The text of the page."


def test_long_comments_stay_outside_the_article():
    comments = f'<div id="comments"><article class="comment">{"no " * 50}</article></div>'
    for html in (f"<article>yes{comments}</article>", f"<main><article>yes</article>{comments}</main>"):
        assert page_templates.main_text(html, set()) == "yes"


@pytest.mark.parametrize("size", [None, 300])
def test_nearest_vectors_have_high_recall(spark, monkeypatch, size):
    if size:  # several graphs
        monkeypatch.setattr(vector_graph, "shard_size", lambda rows, dimension: size)
    points = np.random.default_rng(0).normal(size=(1500, 16)).astype(np.float32)
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + [(9000, None), (9020, [0.0] * 16), (9040, [math.nan] * 16)]
    got = {}
    for r in vector_graph.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = points.astype(float) @ points.T.astype(float)
    np.fill_diagonal(scores, -np.inf)
    assert len(got) == 75 and np.mean([len(got[i] & set(np.argsort(-scores[i])[:20].tolist())) / 20 for i in got]) >= 0.9


def test_graphs_grow_with_the_table_up_to_what_a_task_holds():
    sizes = [vector_graph.shard_size(10 ** n, 64) for n in range(3, 13)]
    assert sizes == sorted(sizes) and sizes[0] == vector_graph.SHARD and sizes[6] > 8 * sizes[0]
    assert sizes[-1] * 64 * 12 < vector_graph.SHARD_BYTES


def test_repeated_ids_do_not_displace_equal_vectors(spark):
    rows = [(1, [1.0, 2.0])] * 30 + [(i, [1.0, 2.0]) for i in range(2, 6)] + [(i, [-1.0, -float(i)]) for i in range(10, 60)]
    got = vector_graph.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id = 5", 3).collect()
    assert sorted((r.rank, r.vec_id) for r in got) == [(1, 1), (2, 2), (3, 3)]


def test_base_spans_equal_a_plain_search(spark):
    """Leftmost matches of each kind over made-up texts of signs that often form one."""
    pick = random.Random(5)
    parts = ["a@b.c", "x_y@d-e.co.uk", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (784) 555-8120", "+12", "é", " ", "-", "7", "12",
             "+", "(", "key=", "abc123"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(3000)] + [" ".join(f"a{i}@b.cd 10.0.0.{i % 300}" for i in range(700))]
    luhn = lambda v: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(re.sub("[^0-9]", "", v)))) % 10 == 0
    digits = lambda v: len(re.sub("[^0-9]", "", v))
    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) < 256 for x in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= digits(v) <= 19 and luhn(v)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= digits(v) <= 15)}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in rows.withColumn("base", personal_data.base_spans()).collect():
        want = sorted((m.start(), list(plain).index(k), k, m.end()) for k, (p, valid) in plain.items() for m in re.finditer(p, r.text) if valid(m[0]))
        assert [(x.start, x.kind, x.end) for x in r.base] == [(a, k, b) for a, _, k, b in want], r.text


def test_redaction_of_many_and_overlapping_spans(spark):
    text = "".join(f"<{i}>é" for i in range(2000))
    spans, at = [], 0
    for i in range(2000):
        size = len(f"<{i}>")
        spans += [(at, "phone", at + size)] + ([(at + 1, "card", at + size + 1)] if i % 5 == 0 else [])
        at += size + 1
    rows = spark.createDataFrame([(text, spans), ("x", [])], "text string, spans array<struct<start: int, kind: string, end: int>>")
    got = rows.select(personal_data.redacted().alias("out")).collect()
    assert [r.out for r in got] == ["".join("[phone]" if i % 5 == 0 else "[phone]é" for i in range(2000)), "x"]


def test_short_secrets_behind_the_words_that_announce_them(spark):
    # Made-up credentials.
    rng = random.Random(3)
    secrets = [f"see api_key={''.join(rng.choices('0123456789abcdef', k=32))} and chapter{i} model x{i} in 2024-01-{i % 28 + 1:02d}" for i in range(300)]
    model = personal_data.train_classifier(spark.createDataFrame([(t,) for t in secrets], "text string"))
    texts = {"password: abc123 is set": "password: [secret] is set", "pwd=ab12": "pwd=[secret]", "route ab12 and chapter7": "route ab12 and chapter7"}
    found = personal_data.find_spans(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    assert {r.text: r.out for r in found.select("text", personal_data.redacted().alias("out")).collect()} == texts


def test_labelers_tell_names_phones_and_addresses_from_other_text(spark):
    # Made-up people and contact data.
    rng = random.Random(5)
    names, streets = ["Anna", "Peter", "Maria", "James"], ["Road", "Street", "Lane"]
    texts = [f"Contact {rng.choice(names)} {rng.choice(['Kovar', 'Lindt', 'Abara'])} at {rng.randint(1, 99)} Old Mill {rng.choice(streets)}, "
             f"call {rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}." for _ in range(30)]
    texts += [f"the Grand Harbour was 0{rng.randint(10, 99)} {rng.randint(100, 999)} {rng.randint(100, 999)} in the {rng.randint(1900, 1999)} Winter Games"
              for _ in range(300)]
    model = personal_data.train_classifier(spark.createDataFrame([(t,) for t in texts], "text string"))
    wanted = {"Contact Anna Berg at 7 High Street, call 555-223-4567.": "Contact [name] at [address], call [phone].",
              "My name is Peter O'Neil": "My name is [name]",
              "the Grand Harbour was 055 123 456 in the 1950 Winter Games": "the Grand Harbour was 055 123 456 in the 1950 Winter Games"}
    found = personal_data.find_spans(spark.createDataFrame([(t,) for t in wanted], "text string"), model)
    assert {r.text: r.out for r in found.select("text", personal_data.redacted().alias("out")).collect()} == wanted
