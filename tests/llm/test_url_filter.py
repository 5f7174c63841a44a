"""URL rules against trying every rule on every url, and keys that collide."""

from __future__ import annotations

import pytest

from tallyline.llm.url_filter import DEFAULT_RULES, DigestArray, url_verdicts

URLS = [
    None, "", "no scheme", "http://", "http://EXAMPLE.org", "http://example.org/", "http://a.b.Example.ORG/es/x?y=/en/1", "http://example.org/en/12",
    "http://example.org/en/2", "http://notexample.org/es/1", "https://x.com/fr/1", "https://x.com/de/#1", "https://x.com?a=/fr/", "https://com/fr/",
    "x://y://org/", "http://é.org/ß", "http://a.org\n/es/", "http://.org/", "http://org./", "http://x.net/" + "a/" * 50_000, "http://" + "a." * 300 + "org/es/",
]


def plain(url, rules=DEFAULT_RULES):
    """Try every rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        h, slash, p = rule.partition("/")
        if host and (host == h or host.endswith("." + h)) and path.startswith(slash + p):
            fits.append((len(rule), len(h), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_rules_match_trying_all_of_them(spark):
    rows = [(n, u, 1) for n, u in enumerate(URLS)] + [(None, URLS[5], 2), (5, URLS[5], 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host int").repartition(3)
    got = url_verdicts(pages).collect()
    assert sorted((str(r[0]), *map(str, r[1:])) for r in got) == sorted((str(n), *map(str, plain(u))) for n, u, _ in rows)
    assert url_verdicts(pages.where("false")).count() == 0
    assert {r.verdict for r in url_verdicts(pages, [], unlisted="block").collect()} == {"block"}
    with pytest.raises(ValueError):
        url_verdicts(pages, [("nohost", "block")])


def test_rules_with_one_key_are_told_apart(scratch):
    def weak(text):
        return len(text) % 3

    rules = [(f"h{n}.org/{'p' * (n % 7)}", "block" if n % 2 else "allow") for n in range(60)] + [("h3.org/ppp", "allow")]
    with open(f"{scratch}/rules", "wb") as out:
        out.write(DigestArray.encode(rules, weak))
    array = DigestArray(f"{scratch}/rules", weak)
    texts = [r.encode() for r, _ in rules] + [b"h1.org/ppp", b"", b"zz"]
    places = array.places(texts)
    assert [array.text(p).decode() if p >= 0 else None for p in places] == [r for r, _ in rules] + [None] * 3
    assert array.blocks[places[3]] == 1
