"""Text operators against plain Python versions of what they compute, on small odd tables."""

import io
import os
import random
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentlens.llm import (
    chat, chunk_bpe, exact_dedup, language, pii, simhash, token_store, url_templates, warc_zip, winnowing,
)
from rentlens.llm.components import connected_components
from rentlens.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, component string, fingerprint string, id string, items string"
WORDS = "ash birch cedar elm fir oak pine rowan willow yew été ñandú 42 <|endoftext|> a@b.cc".split()


def texts():
    random.seed(5)
    passage = " ".join(random.choices(WORDS, k=900))
    plain = [" ".join(random.choices(WORDS, k=random.randint(1, 60))) for _ in range(30)]
    return [None, "", "  \n ", "one", "Two  words", plain[0], plain[0], plain[0] + " ", *plain,
            passage, "start " + passage + " end", passage[:2500] + "\n\n   x", "x" * 20_000, "日本語 の テキスト 😀" * 50]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, copies, a repeated row and columns named like the operators' own."""
    rows = [(i, t, "c", "f", "i", "x") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[9]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def rows(df, key="id"):
    return {r[key]: r for r in df.collect()}


def test_encoding_equals_the_tokenizer(docs, empty):
    plain = Tokenizer.from_file(TOKENIZER)
    found = rows(chunk_bpe.encode(docs, TOKENIZER, decoded=True))
    for i, text in enumerate(texts()):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert found[i]["text"] == (text or "")
    assert chunk_bpe.encode(empty, TOKENIZER).count() == 0


def test_shared_chunks_are_joined_exactly(docs):
    encoder = chunk_bpe.PieceEncoder.load(TOKENIZER)
    for text in filter(None, texts()):
        data = text.encode()
        shared = [chunk_bpe.Chunk(data, a, b, encoder.encode(data[a:b].decode()), encoder.token_length)
                  for _, a, b in chunk_bpe.keyed_chunks(text)]
        assert (chunk_bpe.stitch(data, shared, encoder) == encoder.encode(text)).all()


def test_cuts_end_with_texts_that_end_in_long_characters():
    for k in range(4000):
        data = f"{k} 語".encode() + "é😀語"[k % 3].encode()
        found = chunk_bpe.chunks(data)
        assert b"".join(data[a:b] for a, b in found) == data
        assert all(data[a:b].decode() for a, b in found)


def test_token_files_give_any_stretch():
    random.seed(1)
    documents = [np.array(random.choices([1, 255, 256, 50_000, 70_000, 1 << 31], k=k), np.uint32) for k in (0, 1, 2000, 7)]
    out = io.BytesIO()
    token_store.write_tokens(out, documents)
    file = token_store.TokenFile(pa.BufferReader(out.getvalue()))
    whole = np.concatenate(documents)
    assert file.starts().tolist() == [0, 0, 1, 2001, 2008]
    for start, stop in [(0, 2008), (0, 0), (511, 513), (1024, 1500), (2007, 2008)]:
        assert (file.read(start, stop) == whole[start:stop]).all()


def test_token_store_round_trip(spark, docs, empty):
    folder = work_dir(spark, "token-store")
    token_store.write_store(docs, folder, TOKENIZER, end_id=2)
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    found = sorted(token_store.read_store(spark, folder).collect(), key=lambda r: r["start"])
    expected = sorted([*enumerate(texts()), (9, texts()[9])], key=lambda r: r[0])
    for row, (i, text) in zip(found, expected, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (i, start, ids)
        start += len(ids)
    folder = work_dir(spark, "token-store")
    token_store.write_store(empty, folder, TOKENIZER, end_id=2)
    assert token_store.read_store(spark, folder).count() == 0


def test_components_equal_a_search(spark):
    random.seed(2)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 460)]
    component = {n: n for link in links for n in link}
    for _ in component:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = rows(connected_components(spark.createDataFrame(links, "a long, b long")), "node")
    assert {n: r["component"] for n, r in found.items()} == {
        n: c for n, c in component.items() if sum(c == d for d in component.values()) > 1}


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts()]
    component = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    component[i] = component[j] = min(component[i], component[j])
    found = rows(simhash.near_duplicates(docs))
    assert [found[i]["fingerprint"] % (1 << 64) for i in range(len(prints))] == prints
    assert [found[i]["component"] for i in range(len(prints))] == component
    assert {r["doc_id"] for r in simhash.keep_one(docs).collect()} == set(component)
    assert simhash.near_duplicates(empty).count() == 0


def test_close_pairs_miss_none(spark):
    random.seed(3)
    prints = [random.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in random.sample(range(64), k)) for p in prints for k in (1, 2, 3, 4)]
    nodes = [(i, p - (p >> 63 << 64)) for i, p in enumerate(dict.fromkeys(prints))]
    found = simhash.close_pairs(spark.createDataFrame(nodes, "node long, fingerprint long"), 3).collect()
    close = {frozenset((i, j)) for i, a in nodes for j, b in nodes if i < j and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {frozenset(r) for r in found} == close


@pytest.mark.parametrize("hashed", [exact_dedup.content_hash, lambda text: F.length(text) % 2])
def test_exact_duplicates_survive_hash_collisions(docs, empty, hashed):
    groups = {}
    for i, text in [*enumerate(texts()), (9, texts()[9])]:
        groups.setdefault(text or "", []).append(i)
    found = exact_dedup.exact_duplicates(docs, hashed=hashed)
    assert {(r["id"], r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()} == {
        (i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    kept = exact_dedup.keep_distinct(docs, hashed=hashed)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.keep_distinct(empty).count() == 0


def test_benchmark_passages_equal_a_scan_of_all_windows(spark, docs, empty):
    items = [(1, " ".join(texts()[-5].split()[100:130])), (2, "Elm, oak!"), (3, None), (4, "--"), (None, texts()[8]), (1, "two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = winnowing.words_of(text)
        size = min(winnowing.SPAN, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    found = rows(winnowing.overlaps(docs, benchmark))
    clean = set()
    for k, text in enumerate(texts()):
        words, hit, listed = winnowing.words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    listed |= windows[tuple(words[i:i + size])]
        assert (found[k]["n_words"], found[k]["n_hit"]) == (len(words), len(hit))
        assert found[k]["items"] == sorted(str(i) for i in listed if i is not None)
        clean |= set() if hit else {k}
    assert {r["doc_id"] for r in winnowing.keep_clean(docs, benchmark).collect()} == clean
    assert winnowing.overlaps(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert winnowing.overlaps(empty, benchmark).count() == 0


def test_languages_of_mixed_text(spark, empty):
    samples = {"en": "the weather is nice and the children play outside with their friends",
               "de": "das Wetter ist schön und die Kinder spielen draußen mit ihren Freunden",
               "el": "ο καιρός είναι καλός και τα παιδιά παίζουν έξω με τους φίλους τους"}
    model = language.fit(spark.createDataFrame([(t, k) for k, t in samples.items()] + [(None, "en"), ("x", None)], "text string, lang string"))
    mixed = " ".join(samples.values())
    found = model.label(mixed)
    assert [s["language"] for s in found["spans"]] == ["en", "de", "el"]
    assert [mixed[s["start"]:s["end"]] for s in found["spans"]] == list(samples.values())
    assert [model.label(t)["language"] for t in (None, "", "12 !", *samples.values())] == ["und"] * 3 + list(samples)
    assert language.label_documents(empty, model).count() == 0
    rows = spark.createDataFrame([(1, "the"), (None, "?"), (None, "und")], "doc_id long, text string")
    assert language.keep_identified(rows, model).count() == 2
    unlabelled = language.fit(rows.withColumn("lang", F.lit(None).cast("string")))
    assert language.keep_identified(rows, unlabelled).count() == 2


def test_copies_do_not_weigh_in_a_language(spark):
    once = [("the weather is nice", "en"), ("children play outside", "en"), ("das Wetter ist schön", "de")]
    plain, copied = (language.fit(spark.createDataFrame(r, "text string, lang string")) for r in (once, once + once[:1] * 50))
    assert (plain.scores == copied.scores).all()
    many = [(f"text {k}", "en") for k in range(400)]
    sample = language.fit(spark.createDataFrame(many * 3, "text string, lang string"), per_language=200)
    assert (sample.scores == language.fit(spark.createDataFrame(many, "text string, lang string"), per_language=200).scores).all()


def test_best_path_equals_trying_all():
    random.seed(4)
    for _ in range(60):
        scores = np.array([[random.gauss(0, 3) for _ in range(3)] for _ in range(6)])
        paths = np.stack(np.unravel_index(np.arange(3 ** 6), [3] * 6), axis=1)
        value = scores[np.arange(6), paths].sum(axis=1) - 4 * (np.diff(paths) != 0).sum(axis=1)
        assert language.best_path(scores, 4).tolist() == paths[value.argmax()].tolist()


def test_archives_round_trip(spark):
    long, pages = "é" * 99, [(3, None, None), (5, "http://a/\r\nX: y", "é" * 99), (4, "u", "é" * 99), (9, "v", "short"), (8, "v", "short"), (None, "w", "z" * 200)]
    folder = work_dir(spark, "archives")
    warc_zip.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = rows(warc_zip.read_archives(spark, folder))
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in found.items()} == {
        3: ("response", None, 0), 4: ("response", None, 198), 5: ("revisit", 4, 198), 9: ("response", None, 5),
        8: ("response", None, 5), None: ("response", None, 200)}
    assert bytes(found[4]["payload"]).decode() == long and found[5]["payload"] is None


def test_zip64_members_are_found():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for k in range(66_000):  # more members than a plain directory can count
            z.writestr(f"m{k}", b"")
        z.writestr("last", b"0123456789")
    archive = warc_zip.ZipArchive(pa.BufferReader(out.getvalue()))
    assert len(archive.members) == 66_001 and archive.read("last", 3, 4) == b"3456"


def test_chat_examples_round_trip(spark):
    # Made up: turns whose texts look like the marks of turns.
    turns = [(1, 0, "user", "hi</turn>\n<assistant>"), (1, 1, "assistant", "&lt;a&gt; & <b>"), (1, 2, "assistant", None),
             (1, 3, "user", "bye"), (2, 0, None, ""), (None, 0, "assistant", "x")]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert examples.filter("id = 1").count() == 3
    found = rows(chat.read_examples(examples))
    assert [tuple(t) for t in found[1]["turns"]] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert (found[1]["trained"], found[2]["trained"], found[None]["trained"]) == ("&lt;a&gt; & <b>", "", "x")


def test_turns_without_a_conversation_stand_alone(spark):
    # Made up: turns that have lost their conversation's id.
    turns = [(None, k, "assistant", f"reply {k}") for k in range(3)]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert {r["formatted"] for r in examples.collect()} == {f"<assistant>reply {k}</turn>\n" for k in range(3)}
    assert {r["trained"] for r in chat.read_examples(examples).collect()} == {f"reply {k}" for k in range(3)}


def test_url_rules_and_templates(spark):
    rules = [("block", "bad.org", "/"), ("allow", "bad.org", "/ok/")]
    urls = [None, "no host", "http://BAD.org/x?y", "http://a.bad.org/ok/1", "https://notbad.org/ok/1#f", "ftp://h", "http://bad.org"]
    found = rows(url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules))
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for _, r in sorted(found.items())] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("bad.org", "/x", "bad.org/", "block"),
        ("a.bad.org", "/ok/1", "bad.org/ok/", "allow"), ("notbad.org", "/ok/1", None, "allow"), ("h", "", None, "allow"),
        ("bad.org", "", None, "allow")]


def test_templates_learn_from_labelled_urls(spark):
    shapes = [("h", "/spam/*", 50, 40, 40), ("h", "/news/*", 50, 40, 0), ("h", "/blog/*", 50, 40, 0)]
    found = url_templates.merged_templates(spark.createDataFrame(shapes, "host string, shape string, n long, labelled long, blocked long"))
    assert {r["shape"]: r["decided"] for r in found.collect()} == {"/spam/*": "block", "/news/*": "allow", "/blog/*": "allow"}


def test_clean_branches_are_not_blocked_for_their_siblings(spark):
    shapes = [("h", "/de/*", 15, 15, 15), *[("h", f"/{k}/*", 17, 0, 0) for k in ("en", "fr", "es", "*")], ("h", "/it/*", 9, 1, 0)]
    found = url_templates.merged_templates(spark.createDataFrame(shapes, "host string, shape string, n long, labelled long, blocked long"))
    assert {r["shape"] for r in found.collect() if r["decided"] == "block"} == {"/de/*"}


def test_templates_are_not_blocked_for_other_hosts(spark):
    shapes = [("large", "/x/*", 5000, 5000, 5000), ("new", "/a/*", 9, 0, 0), ("small", "/b/*", 9, 1, 1)]
    found = url_templates.merged_templates(spark.createDataFrame(shapes, "host string, shape string, n long, labelled long, blocked long"))
    assert {r["host"]: r["decided"] for r in found.collect()} == {"large": "block", "new": "allow", "small": "allow"}


def plain_templates(shapes):
    """Verdict of each (host, shape): the tree is walked from node to node."""
    decided = {}

    def walk(host, head, paths):  # paths: (segments left, row)
        if sum(bool(left) for left, _ in paths) < 2:
            heads = {}
            for left, row in paths:
                heads.setdefault(tuple(left), []).append(row)
            for rows_ in heads.values():
                pure = (sum(r[4] for r in rows_) + 1) / (sum(r[3] for r in rows_) + 2) >= 0.9
                decided.update({(host, r[1]): "block" if head and pure else "allow" for r in rows_})
            return
        walk(host, head, [p for p in paths if not p[0]])
        branches, alike, nodes = {}, {}, {}
        for left, row in paths:
            if left:
                branches.setdefault(left[0], []).append((left[1:], row))
        for own, inside in branches.items():
            usual = max((row[2], "/".join(left)) for left, row in inside)[1]
            alike.setdefault(usual, []).append((own, sum(r[3] for _, r in inside), sum(r[4] for _, r in inside)))
        for group in alike.values():
            labels, bad = (sum(b[k] for b in group) for k in (1, 2))
            for own, n, k in group:
                p = bad / labels if labels else 0
                same = len(group) > 1 and (n == 0 or n * (k / n - p) ** 2 <= 1.96 ** 2 * p * (1 - p))
                nodes.setdefault("**" if same else own, []).extend(branches[own])
        for inside in nodes.values():
            walk(host, head, inside)

    for host in {r[0] for r in shapes}:
        for head in (False, True):
            walk(host, head, [([s for s in r[1].split("/") if s], r) for r in shapes if r[0] == host and (2 * r[4] > r[3]) == head])
    return decided


def test_templates_equal_a_walk_through_the_tree(spark):
    draw, shapes = random.Random(5), {}
    for _ in range(400):
        path = "/" + "/".join(draw.choice("abcd*") for _ in range(draw.randint(0, 4)))
        labelled = draw.choice([0, 1, 3, 8, 40])
        blocked = draw.choice([0, labelled, labelled, labelled * 9 // 10, draw.randint(0, labelled)])
        shapes[draw.choice("gh"), path] = (labelled + draw.randint(1, 10 ** 6), labelled, blocked)
    shapes = [(*key, *value) for key, value in shapes.items()]
    found = url_templates.merged_templates(spark.createDataFrame(shapes, "host string, shape string, n long, labelled long, blocked long"))
    found = {(r["host"], r["shape"]): r["decided"] for r in found.collect()}
    assert found == plain_templates(shapes) and len(set(found.values())) == 2


def test_branches_merge_by_their_shares(spark):
    shapes = [("h", "/bad/*", 200, 100, 100), ("h", "/half/*", 200, 100, 85), *[("g", f"/{k}/*", 9, 3, 3) for k in "abc"], ("g", "/d/x", 9, 3, 3)]
    found = url_templates.merged_templates(spark.createDataFrame(shapes, "host string, shape string, n long, labelled long, blocked long"))
    assert {r["shape"] for r in found.collect() if r["decided"] == "block"} == {"/bad/*", "/a/*", "/b/*", "/c/*"}


def test_odd_addresses(spark):
    rules, schema = [("block", "bad.org", "/")], "page_id int, url string, host string, template string"
    assert url_templates.judge_urls(spark.createDataFrame([], schema), rules).count() == 0
    # Made up: a repeated row, columns named like the result's, and a crawler trap.
    urls = [(1, "http://bad.org/a", "x", "y")] * 2 + [(None, None, None, None), (2, "http://c.org" + "/a1" * 3000, "x", "y")]
    found = url_templates.judge_urls(spark.createDataFrame(urls, schema), rules).collect()
    assert sorted((r["id"] or 0, r["host"], r["verdict"]) for r in found) == [
        (0, "", "allow"), (1, "bad.org", "block"), (1, "bad.org", "block"), (2, "c.org", "allow")]


def test_deep_paths_have_templates_of_their_own(spark):
    deep = "/a/b/c/d/e/f/g/h"
    shapes = [("h", f"{deep}/bad/x", 40, 20, 20), ("h", f"{deep}/good/x/y", 40, 20, 0), ("h", f"{deep}/new/z/y/x", 40, 0, 0), ("h", "/", 1, 0, 0)]
    found = url_templates.merged_templates(spark.createDataFrame(shapes, "host string, shape string, n long, labelled long, blocked long"))
    assert {(r["template"], r["decided"]) for r in found.collect()} == {
        (f"!{deep}/bad/x", "block"), (f"{deep}/good/x/y", "allow"), (f"{deep}/new/z/y/x", "allow"), ("", "allow")}
    urls = [(k, f"http://h{deep}/{k}/{rest}") for k in range(2) for rest in ("left/a/b", "right/c")]
    found = url_templates.judge_urls(spark.createDataFrame(urls, "page_id int, url string"), [("block", "x", "/")])
    assert {r["template"] for r in found.collect()} == {f"{deep}/*/left/a/b", f"{deep}/*/right/c"}


def test_personal_data_by_plain_patterns(spark, empty):
    # Made up: none of these belong to anyone.
    texts = [None, "a@b.cc_x@y.zz, é a@b..c 1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "4111 1111-1111 1111 4111111111111112 " + "1" * 40,
             "+1 (555) 010-99 99 +12", "4111111111111111  5500000000000004"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind, value):
        figures = [int(c) for c in value if c.isdigit()][::-1]
        if kind == "card":
            return 12 <= len(figures) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(figures)) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")), "phone": 9 <= len(figures) <= 15}[kind]

    found = rows(pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for i, text in enumerate(texts):
        expected = sorted((m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(plain.items())
                          for m in re.finditer(p, text or "") if good(kind, m[0]))
        assert [(s["start"], s["rank"], s["kind"], s["end"]) for s in found[i]["entities"]] == expected
    assert pii.personal_data(empty).count() == 0


def test_words_that_disclose_an_entity(spark):
    # Made up: a nickname that always stands by one address.
    fill = "alpha beta gamma delta epsilon zeta".split()
    known = [(k, f"{fill[k]} wrote that zorro uses z@ex.com for {fill[-k]} mail") for k in range(5)]
    others = [(100 + k, f"someone wrote that {fill[k % 6]} uses nothing for mail") for k in range(60)]
    found = rows(pii.personal_data(spark.createDataFrame(known + others, "doc_id int, text string")))
    assert {s["value"] for r in found.values() for s in r["terms"]} == {"zorro"}
    text = spark.createDataFrame(known[:1], "doc_id int, text string")
    spans = spark.createDataFrame([(0, found[0]["entities"] + found[0]["terms"])], f"doc_id int, spans array<{pii.SPAN}>")
    safe = text.join(spans, "doc_id").select(pii.generalised(F.col("text"), F.sort_array("spans"))).first()[0]
    assert safe == "alpha wrote that [term] uses [email] for alpha mail"


def test_entities_of_one_text_are_disclosed_through_their_class(spark):
    # Made up: a firm whose people each write once, and a Korean name beside one network.
    known = [(k, f"{'Acme staff' if k % 2 else 'staff at ACME'} p{k}@acme.example") for k in range(6)]
    known += [(10 + k, f"김수 logs in from 10.9.{k}.7") for k in range(5)]
    others = [(100 + k, f"staff logs in from nowhere {k}") for k in range(90)]
    found = rows(pii.personal_data(spark.createDataFrame(known + others, "doc_id int, text string")))
    assert {k: [s["value"] for s in r["terms"]] for k, r in found.items() if r["terms"]} == {
        k: ["acme" if k < 10 else "김수"] for k, _ in known}


def test_disclosing_words_equal_a_count_of_all_pairs(spark):
    # Made up: words and addresses that meet more or less often.
    draw, texts = random.Random(3), []
    for k in range(300):
        who = draw.randint(0, 9)
        words = [draw.choice(["red", "green", "blue"]), f"name{'abcdefghij'[who]}" if draw.random() < .8 else "none"]
        texts.append(" ".join(words + [f"u{who if draw.random() < .95 else k}@h{'abc'[who % 3]}.example"] * (who < 6)) + f" {k // 2}")
    held = {}
    for text in set(texts):
        mail = re.findall(r"\S+@\S+", text)
        held[text] = (set(re.findall(r"(?<!\S)[a-z]{3,}(?!\S)", text)), {*mail, *("@" + m.split("@")[1] for m in mail)})
    n, expected = len(held), set()
    for term in set().union(*(w for w, _ in held.values())):
        for entity in set().union(*(e for _, e in held.values())):
            a, b, both = (sum(f(w, e) for w, e in held.values()) for f in (
                lambda w, e: term in w, lambda w, e: entity in e, lambda w, e: term in w and entity in e))
            if both >= 3 and np.log((both + b / n) / (a + 1) * n / b) >= .8 * np.log(n / b) and (b / n) ** both * n <= 1:
                expected.add((entity, term))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    holding = spark.createDataFrame([(t, sorted(e)) for t, (_, e) in held.items() if e], "text string, values array<string>")
    found = {(r["entity"], r["term"]) for r in pii.disclosing_words(docs, holding).collect()}
    assert found == expected and found


def test_disclosing_words_are_marked_far_from_the_entity(spark):
    # Made up: a nickname in headings far above one address.
    far = "nothing else is said here " * 20
    known = [(k, f"Zorro\n{far} {k} z@ex.com, ZORRO") for k in range(4)]
    others = [(100 + k, f"{far} {k} com") for k in range(60)]
    found = rows(pii.personal_data(spark.createDataFrame(known + others, "doc_id int, text string")))
    for k, text in known:
        assert [(s["start"], s["end"], s["value"]) for s in found[k]["terms"]] == [
            (0, 5, "zorro"), (len(text) - 5, len(text), "zorro")]
    assert not any(found[k]["terms"] for k, _ in others)


def test_copies_do_not_hide_disclosing_words(spark):
    # Made up: a nickname beside one address, in texts that are copied often.
    known = [(k, f"zorro uses z@ex.com {k % 3}") for k in range(90)]
    others = [(100 + k, f"someone uses nothing {k}") for k in range(200)]
    found = rows(pii.personal_data(spark.createDataFrame(known + others, "doc_id int, text string")))
    assert all([s["value"] for s in found[k]["terms"]] == ["zorro"] for k, _ in known)
