"""Address verdicts on hand-made addresses."""

import random
import re

import pytest
from pyspark.sql import functions as F

from seatwise.llm import url_filter as U

CASES = [
    # url, host, path, rule, verdict
    ("http://WWW.Example.com/en/a?b#c", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("https://porn.example.com/", "porn.example.com", "/", "com/", "allow"),
    ("https://a.net/es/1", "a.net", "/es/1", "net/es/", "block"),
    ("https://a.net/espresso", "a.net", "/espresso", None, "allow"),
    ("https://a.com", "a.com", "", None, "allow"),
    ("https://a.com?x=/en/", "a.com", "", None, "allow"),
    ("https://a.org#/x", "a.org", "", None, "allow"),
    ("https://www.CASINO-royal.org/x", "www.casino-royal.org", "/x", None, "block"),
    ("https://casinos.org/x", "casinos.org", "/x", None, "block"),
    ("https://sportwetten.org/", "sportwetten.org", "/", None, "block"),
    ("https://a.org/werbung/tracking", "a.org", "/werbung/tracking", None, "block"),
    ("https://apuesta-gratis.org/", "apuesta-gratis.org", "/", None, "block"),
    ("https://a.org/free/bets", "a.org", "/free/bets", None, "block"),
    ("https://a.org/bet/bets", "a.org", "/bet/bets", None, "allow"),
    ("https://adult-education.org/", "adult-education.org", "/", None, "allow"),
    ("https://cheap-cheap.org/", "cheap-cheap.org", "/", None, "allow"),
    ("https://cheap-pills.org/", "cheap-pills.org", "/", None, "block"),
    ("https://a.org/essex/sussex2", "a.org", "/essex/sussex2", None, "allow"),
    ("https://a.org/1xxx2", "a.org", "/1xxx2", None, "block"),
    ("ftp://a://b/c", "a:", "//b/c", None, "allow"),
    ("xxx", "", "", None, "block"),
    ("no scheme", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("rows", [CASES, []])
def test_verdicts(spark, rows):
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(rows)], "page_id bigint, url string")
    pages = pages.withColumn("host", F.lit("other")).withColumn("judged", F.lit(1))
    got = U.judge_urls(pages).orderBy("page_id")
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert [tuple(r)[1:] for r in got.collect()] == [c[1:] for c in rows]


def test_empty_vocabulary_and_rules(spark):
    pages = spark.createDataFrame([(1, "http://xxx.com/")], "page_id bigint, url string")
    assert U.judge_urls(pages, {}, [], [], clear=[]).first().verdict == "allow"


BLOCKED = """
pornhub.org youporn.net xnxx.org onlinecasino.org bestcasinobonus.net freeporn.tv/new www.redtube.net/12 hentaiworld.org
livesexcams.tv xxx.tv/clips escort-girls.org/paris adult-dating.org a.org/free-sex-webcam milf-tube.org sexy-lingerie-girls.org
bet365.org pokerstars.eu poker-night.org a.org/casino/bonus sportwetten24.de paris-sportifs.fr apuestasdeportivas.es
free-lottery-odds.org a.org/slots/jackpot bingo-bonus.org viagra-shop.org buycialisonline.org a.org/payday-loans/apply
replica-pharmacy.org cheap-pills.info a.org/keygen/crack warez.cc adserver.a.org/x ads.a.org/tracking/1 popunder.net
"""
ALLOWED = """
a.org/phishing-attack-explained a.org/security/malware-analysis a.org/ford-escort-1998 a.org/topics/sex-education
a.org/free-click-and-collect wetten.overheid.nl www.pornic.fr ville-pornichet.fr/mairie a.org/wiki/Essex middlesex.ac.uk
a.org/specialists/cardiology socialist.org a.org/man/ssh-keygen a.org/cheap-flights-free-wifi a.org/hot-deals/winter
a.org/time-slots a.org/russian-roulette-film a.org/wire-strippers a.org/adult-education a.org/girls-football a.org/diet/single-serving
a.org/win-win-negotiation a.org/farm/free-range-eggs a.org/alphabet/letters a.org/better/betting-shops-closed a.org/student-loans
a.org/pharmacy/opening-hours a.org/parcel/tracking a.org/super-glue/track-and-trace a.org/amateur-radio a.org/egalite-des-sexes
a.org/gambling-addiction-help a.org/new-york-lottery-history a.org/abode/adobe a.org/nudes-in-renaissance-art analytics.gov/traffic
"""


@pytest.mark.parametrize("url", BLOCKED.split())
def test_blocked(url):
    assert U.Vocabulary(U.STRICT, U.SOFT, 2, U.CLEAR, U.HARMLESS.split()).blocks(f"https://{url}")


@pytest.mark.parametrize("url", ALLOWED.split())
def test_allowed(url):
    assert not U.Vocabulary(U.STRICT, U.SOFT, 2, U.CLEAR, U.HARMLESS.split()).blocks(f"https://{url}")


def test_verdicts_equal_looking_for_each_term_by_itself():
    """Made-up addresses from a few letters, so that terms overlap and touch."""
    pick = random.Random(2)
    strict, soft, clear = ["aab", "ba-b/bb"], ["ab/abb", "ba", "a", "b-a"], ["aba", "aab"]
    vocabulary = U.Vocabulary(strict, soft, 2, clear, ["abab"])

    def found(term, text):
        return any(re.search(f"(?<![a-z]){form}(?![a-z])", text) for form in term.split("/"))

    for _ in range(3000):
        host, path = ("".join(pick.choices("aab-.1", k=pick.randrange(9))) for _ in range(2))
        url = f"x://{host}/{path}"
        plain = url.replace("abab", "----")
        hits = 2 * sum(found(t, plain) for t in strict) + sum(found(t, plain) for t in soft)
        assert vocabulary.blocks(url) == (hits >= 2 or any(t in plain.split("/")[2] for t in clear)), url


def test_long_and_repeated_addresses(spark):
    rows = [(1, "https://a.org/" + "essex/" * 50_000), (2, "https://a.org/" + "x" * 300_000 + "/casino"), (3, "https://a.org/"), (3, "https://a.org/")]
    got = U.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"))
    assert sorted((r.page_id, r.verdict) for r in got.collect()) == [(1, "allow"), (2, "block"), (3, "allow"), (3, "allow")]
