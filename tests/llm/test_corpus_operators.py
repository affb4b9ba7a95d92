"""Corpus-wide operators against brute force on small made-up tables."""

import gzip
import hashlib
import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from sessionlens.llm import ngram_join, suffix_dedup, url_trust, warc


def texts_with_copies(seed, n=150):
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdef", k=rnd.randint(1, 6))) for _ in range(300)]
    out = [None, "", " \n", "one", "One", "two words"]
    for _ in range(n):
        if len(out) > 20 and rnd.random() < 0.6:
            own = (rnd.choice(out[6:]) or "").split(" ")
            for _ in range(rnd.choice([0, 1, 1, 2, 5])):
                own[rnd.randrange(len(own))] = rnd.choice(words)
            out.append(" ".join(own))
        else:
            out.append(" ".join(rnd.choices(words, k=rnd.choice([3, 8, 25, 60, 200]))))
    return out


def test_groups_of_near_copies(spark):
    texts = texts_with_copies(3)
    rows = [(i if i != 9 else None, t, 1) for i, t in enumerate(texts)] + [(20, texts[20], 1), (20, texts[21], 1)]
    like = ngram_join.Similarity()
    sets = [set(ngram_join.shingle_set(t, 4).tolist()) for _, t, _ in rows]
    near = {i: {i} for i in range(len(rows))}
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and near[i] is not near[j] and like.similar(len(sets[i] & sets[j]), len(sets[i] | sets[j])):
            near[i] |= near[j]
            for k in near[i]:
                near[k] = near[i]
    want = [(i, len(s), min((rows[k][0] for k in near[n] if rows[k][0] is not None), default=None) if s else i)
            for n, ((i, _, _), s) in enumerate(zip(rows, sets))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, size int")
    got = [tuple(r)[:3] for r in ngram_join.group_near_copies(table).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert len({id(near[n]) for n, s in enumerate(sets) if s}) + sum(not s for s in sets) == ngram_join.one_per_group(table).count()


def test_repeated_passages(spark):
    rnd = random.Random(7)
    passages = ["".join(rnd.choices("ab é\n", k=rnd.choice([30, 49, 50, 51, 90]))) for _ in range(25)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 300] + ["".join(rnd.choices(passages, k=rnd.randint(1, 6))) for _ in range(60)]
    rows = [(i if i != 11 else None, t, 0) for i, t in enumerate(texts)] + [(8, texts[9], 0), (8, texts[8], 0)]
    rnd.shuffle(rows)
    want = []
    for i, text, _ in rows:
        raw = (text or "").encode()
        earlier = {o[p:p + 50] for j, t, _ in rows if None not in (i, j) and j < i for o in [(t or "").encode()] for p in range(len(o) - 49)}
        gone = [any(raw[p:p + 50] in earlier for p in range(max(0, at - 49), min(at, len(raw) - 50) + 1)) for at in range(len(raw))]
        want.append((i, hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest(), sum(gone)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, kept int")
    got = [(r.doc_id, hashlib.sha256(r.kept).hexdigest(), sum(s.end - s.start for s in r.spans)) for r in suffix_dedup.remove_repeats(table).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_copies_send_few_rows_to_the_tasks_of_their_text():
    text = " ".join(f"word{i} and" for i in range(300))
    copies = lambda n: pa.RecordBatch.from_arrays([pa.array(range(n), pa.int64()), pa.array([text] * n)], ["doc", "text"])
    keys = lambda n: [k for b in suffix_dedup._unit_rows(50)(iter([copies(n)])) for k in b.column("anchor").to_pylist()]
    assert len(keys(500)) == 500 * len(keys(1)) and sorted(k for k in keys(500) if k >= 0) == sorted(keys(1))
    signed = lambda n: sum(b.num_rows for b in ngram_join._signed(ngram_join.Similarity())(iter([copies(n).select(["text"])] * 2)))
    assert signed(500) == signed(1) > 0


def test_texts_that_share_only_phrases_have_no_passages_to_compare():
    rnd = random.Random(3)
    letters = lambda: "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=30))
    texts = [" in accordance with ".join(letters() for _ in range(40)).encode() for _ in range(2)]
    one, other = (set(suffix_dedup.units(np.frombuffer(text, np.uint8), 50)[0].tolist()) for text in texts)
    assert one and not one & other


def test_archives_round_trip(spark):
    long = "é" * 600
    rows = [(1, "http://a/", long), (2, None, long), (3, "http://c\r\nX: y", long), (3, "http://c", long), (None, "u", long), (5, "s", "short"),
            (6, "s", "short"), (7, "n", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = f"{ngram_join.Scratch(spark, 'archive-test').root}/warc"
    warc.write_archives(warc.page_records(pages), folder)
    records = warc.read_archives(spark, folder)
    got = sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_length, bytes(r.payload or b"")) for r in records.collect())
    name, body = "urn:page:", long.encode()
    assert got == sorted([(name + "1", "revisit", name + "3", 1200, b""), (name + "2", "revisit", name + "3", 1200, b""),
                          (name + "3", "response", "", 1200, body), (name + "3", "revisit", name + "3", 1200, b""),
                          (name, "revisit", name + "3", 1200, b""), (name + "5", "response", "", 5, b"short"),
                          (name + "6", "response", "", 5, b"short"), (name + "7", "response", "", 0, b"")])
    heads = warc.read_archives(spark, folder, "record_id string, record_type string").filter("record_type = 'revisit'")
    assert heads.count() == 4


def test_archives_keep_what_was_appended_until_it_is_replaced(spark):
    folder = f"{ngram_join.Scratch(spark, 'archive-test').root}/warc"
    page = lambda n: warc.page_records(spark.createDataFrame([(n, "u", f"page {n}")], "page_id bigint, url string, html string"))
    found = lambda: sorted(bytes(r.payload) for r in warc.read_archives(spark, folder).collect())
    warc.write_archives(page(1), folder)
    warc.write_archives(page(2), folder)
    assert found() == [b"page 1", b"page 2"]
    page(3).write.format("warc").mode("overwrite").save(folder)
    assert found() == [b"page 3"]
    warc.write_archives(page(4), folder)
    assert found() == [b"page 3", b"page 4"]


def test_compressed_archives_of_other_writers(spark, tmp_path):
    # Two made-up records, one gzip member each, as web crawlers write them.
    record = lambda kind, mime, body: (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Type: {mime}\r\n"
                                       f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"
    members = [record("warcinfo", "application/warc-fields", b"software: none\r\n\r\n"),
               record("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nX: y\r\n\r\nhello"), record("resource", "text/plain", b"a\r\n\r\nb")]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert [(r.record_type, bytes(r.payload)) for r in rows] == [
        ("warcinfo", b"software: none\r\n\r\n"), ("response", b"hello"), ("resource", b"a\r\n\r\nb")]
    assert warc.read_archives(spark, str(tmp_path), "record_id string").filter("record_id = 'urn:resource'").count() == 1


def test_urls_by_rules_and_links(spark):
    rules = (("block", "bad.org/"), ("allow", "bad.org/ok/"), ("allow", "good.org/"))
    link = '<a href="https://{}/x">'
    rows = [(1, "http://www.BAD.org/a?b", ""), (2, "http://bad.org/ok/1", ""), (3, "http://good.org/", link.format("Liked.net")),
            (4, "http://liked.net#x", ""), (5, "http://fan.net", link.format("www.bad.org")), (6, None, None), (7, "no scheme", ""), (8, "x://notbad.org/", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
           url_trust.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string"), rules).collect()}
    assert got == {1: ("www.bad.org", "/a", "bad.org/", "block"), 2: ("bad.org", "/ok/1", "bad.org/ok/", "allow"),
                   3: ("good.org", "/", "good.org/", "allow"), 4: ("liked.net", "", None, "allow"), 5: ("fan.net", "", None, "block"),
                   6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("notbad.org", "/", None, "allow")}


def test_a_path_rule_speaks_only_for_its_path(spark):
    rules, link = (("block", "mixed.org/de/"),), '<a href="http://mixed.org/{}">'
    rows = [(i, f"http://mixed.org/de/{i}", "") for i in range(9)]
    rows += [(10, "http://mixed.org/en/", link.format("de/1")), (11, "http://www.mixed.org/", ""),
             (12, "http://fan.net/", link.format("de/1?x")), (13, "http://reader.net/", link.format("en/"))]
    got = {r.page_id: r.verdict for r in
           url_trust.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string"), rules).collect()}
    assert got == dict.fromkeys([*range(9), 12], "block") | dict.fromkeys([10, 11, 13], "allow")


def test_hosts_whose_links_lead_to_a_blocked_host_are_blocked(spark):
    link = '<a href="http://{}/x">'
    for fans in (5, 5_000):
        rows = [(0, "http://bad.org/", "")] + [(i, f"http://fan{i}.net/", link.format("bad.org")) for i in range(1, fans + 1)]
        rows.append((-1, "http://reader.net/", "".join(map(link.format, ["bad.org", "a.com", "b.com", "c.com"]))))
        pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
        judged = {r.page_id: r.verdict for r in url_trust.judge_urls(pages, (("block", "bad.org/"),)).collect()}
        assert judged == dict.fromkeys(range(fans + 1), "block") | {-1: "allow"}


def test_trust_and_distrust_equal_plain_rounds(spark):
    rnd = random.Random(8)
    links = sorted({(rnd.choice("abcdefgh"), rnd.choice("abcdefghij")) for _ in range(30)})
    seeds = {"a": (1.0, 0.0), "b": (0.0, 1.0), "c": (0.0, 0.0), "j": (0.0, 1.0)}
    names = sorted({n for pair in links for n in pair} | set(seeds))
    out = {n: [dst for src, dst in links if src == n] for n in names}
    trust, distrust = dict.fromkeys(names, 0.0), dict.fromkeys(names, 0.0)
    for _ in range(40):
        trust = {n: 0.5 * seeds.get(n, (0, 0))[0] + 0.5 * sum(trust[src] / len(out[src]) for src, dst in links if dst == n) for n in names}
        distrust = {n: 0.5 * seeds.get(n, (0, 0))[1] + 0.5 * sum(distrust[dst] for dst in out[n]) / max(1, len(out[n])) for n in names}
    got = {r.area: (r.trust, r.distrust) for r in url_trust.spread(
        spark.createDataFrame([(n, *s) for n, s in seeds.items()], "area string, trust double, distrust double"),
        spark.createDataFrame(links, "src string, dst string"), tolerance=1e-6).collect()}
    for name in names:
        assert all(abs(x - y) < 1e-4 for x, y in zip(got.get(name, (0, 0)), (trust[name], distrust[name])))
