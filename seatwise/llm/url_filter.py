"""Address filter: host and path rules first, then a weighted vocabulary.

A rule names a host and the start of a path; it fits the host itself and all its
subdomains, and the longest rule that fits decides. Any other address is searched for
all vocabulary terms at once by an Aho-Corasick automaton. A term counts where no letter
touches it on either side, so ``essex`` is not ``sex``; plurals and other forms are therefore
listed with their term, in English, German, French and Spanish. Host names join words, as in
``onlinecasino``: terms too clear to be part of another word count there with letters around them.
One strict or clear term blocks an address; soft terms, harmless alone, block it from two different ones
on. Words that also name a topic, a product or a science are soft, and everyday words are no terms at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seatwise.llm import text as T

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Terms by category; the forms of one term are joined by "/" and count once.
STRICT_TERMS = {
    "adult": (
        "porn/porno/pornos/porns/pornography/pornographie/pornografie/pornografia/pornographic xxx hentai milf/milfs "
        "erotic/erotica/erotik/erotique/erotico sexcam/sexcams/sexchat striptease onlyfans camgirl/camgirls x-rated/xrated "
        "blowjob/blowjobs putas hure/huren"
    ),
    "gambling": (
        "casino/casinos/kasino/kasinos poker blackjack baccarat slotmachine/slotmachines bookmaker/bookmakers bookie/bookies "
        "sportsbook/sportsbooks sportwetten gluecksspiel/gluecksspiele spielautomat/spielautomaten paris-sportifs/parissportifs "
        "apuestas tragaperras tragamonedas"
    ),
    "adverts and tracking": (
        "adserver/adservers/adserv adservice/adservices adserving adclick/adclicks adtrack/adtracker/adtracking adnetwork/adnetworks "
        "doubleclick popunder/popunders clicktrack/clicktracker/clicktracking"
    ),
    "spam": "viagra cialis levitra warez payday-loan/payday-loans/paydayloan/paydayloans get-rich-quick linkfarm/linkfarms",
}
# Strict terms that count inside a host name whatever stands beside them.
CLEAR_TERMS = {
    "adult": (
        "porn hentai xnxx xvideos xhamster redtube youjizz chaturbate brazzers camgirl sexcam sexchat sexshop sextube sexvideo livesex "
        "freesex escortgirl escortservice xxxvideo xxxtube striptease milfs"
    ),
    "gambling": (
        "casino sportsbook sportwetten pokerstars onlinepoker pokeronline partypoker slotmachine freeslots slotsonline onlineslots "
        "bet365 1xbet betfair sportsbetting onlinebetting onlinegambling bookmaker tragaperras parissportifs apuestasdeportivas"
    ),
    "adverts and tracking": "adserver doubleclick popunder clicktracker adnetwork",
    "spam": "viagra paydayloan linkfarm warez buycialis cheappills",
}
# Place names and the like that hold a clear term.
HARMLESS = "pornic pornichet"
SOFT_TERMS = {
    "adult": (
        "adult/adults/adulte/adultes/adulto/adultos sex/sexe/sexo sexy nude/nudes/nudity/naked/nackt/nackte/desnuda/desnudas escort/escorts/escorte/escortes "
        "dating/rencontre/rencontres/citas webcam/webcams/cams girls/chicas/filles amateur/amateurs lingerie uncensored fetish/fetisch/fetiche "
        "stripper/strippers boobs"
    ),
    "gambling": (
        "bet/bets/betting/bettor/wette/apuesta/pari gambling/gamble/gambler/gamblers lottery/lotteries/lotto/lotterie/loterie/loteria "
        "bonus/bonuses/boni/bono/bonos odds wager/wagers bingo slot/slots jackpot/jackpots roulette spins/freispiele"
    ),
    "adverts and tracking": (
        "ads/adv/advert/adverts/advertising/advertisement/advertisements/werbung/publicite/publicidad tracker/trackers/tracking "
        "banner/banners affiliate/affiliates/affiliation popup/popups sponsored adware clickbait"
    ),
    "spam": (
        "free/gratis/gratuit/gratuits/gratuite/gratuites/kostenlos/cheap/cheapest/billig/billige/barato/baratos/barata/baratas "
        "crack/cracks/cracked keygen/keygens serials loan/loans/kredit/kredite/prestamo/prestamos "
        "pharmacy/pharmacies/pharmacie/farmacia/apotheke pill/pills/pillen/pilule/pilules/pastillas replica/replicas weight-loss/weightloss/abnehmen"
    ),
}
STRICT = " ".join(STRICT_TERMS.values()).split()
CLEAR = " ".join(CLEAR_TERMS.values()).split()
SOFT = " ".join(SOFT_TERMS.values()).split()
SOFT_LIMIT = 2

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_JUDGED = StructType([StructField(n, StringType()) for n in ("host", "path", "rule", "verdict")])


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host with A-Z lower-cased and the path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def longest_rule(host: str, path: str, rules: Iterable[str]) -> str | None:
    """The longest rule that fits; of equally long ones, that of the longer host."""
    fitting = [
        (len(rule), len(name), rule)
        for rule in rules
        for name, _, rest in [rule.partition("/")]
        if (host == name or host.endswith("." + name)) and path.startswith("/" + rest)
    ]
    return max(fitting)[2] if fitting else None


class Vocabulary:
    """Strict, clear and soft terms, each with its forms, in one automaton."""

    def __init__(
        self, strict: Iterable[str], soft: Iterable[str], soft_limit: int, clear: Iterable[str] = (), harmless: Iterable[str] = ()
    ):
        self.soft_limit, self.harmless = soft_limit, list(harmless)
        weights: dict[str, dict[str, int]] = {}  # by form: its terms
        for weight, terms in ((1, soft), (soft_limit, strict)):
            for term in terms:
                for form in term.split("/"):
                    weights.setdefault(form, {})[term] = weight
        self.automaton = ahocorasick.Automaton()
        clear = set(clear)
        for form in weights.keys() | clear:
            self.automaton.add_word(form, (form, weights.get(form, {}), form in clear))
        self.automaton.make_automaton()

    def blocks(self, url: str) -> bool:
        url = url.translate(_LOWER)
        for word in self.harmless:
            url = url.replace(word, "-" * len(word))
        host_start = url.find("://") + 3
        host_end = host_start + len(host_and_path(url)[0])
        hits = {}
        if len(self.automaton):
            for end, (form, terms, clear) in self.automaton.iter(url):
                start = end + 1 - len(form)
                if clear and host_start <= start and end < host_end:
                    return True
                if not url[max(0, start - 1):start].isalpha() and not url[end + 1:end + 2].isalpha():
                    hits.update(terms)
        return sum(hits.values()) >= self.soft_limit


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = RULES,
    strict: Iterable[str] = STRICT,
    soft: Iterable[str] = SOFT,
    soft_limit: int = SOFT_LIMIT,
    clear: Iterable[str] = CLEAR,
    harmless: Iterable[str] = HARMLESS.split(),
) -> DataFrame:
    """The verdict on every page's address.

    Returns page_id, host, path, rule (null where none fits) and verdict, ``allow`` or
    ``block``; one row per row of ``pages``. A null address, or one without ``://``, has an
    empty host and path, fits no rule and is judged by the vocabulary alone. Columns other
    than page_id and url are ignored.
    """
    rules, strict, soft, clear, harmless = dict(rules), list(strict), list(soft), list(clear), list(harmless)

    @F.arrow_udf(_JUDGED)
    def judged(urls: pa.Array) -> pa.Array:
        vocabulary, rows = Vocabulary(strict, soft, soft_limit, clear, harmless), []
        for url in urls.to_pylist():
            host, path = host_and_path(url)
            rule = longest_rule(host, path, rules)
            verdict = rules[rule] if rule else ("block" if vocabulary.blocks(url or "") else "allow")
            rows.append({"host": host, "path": path, "rule": rule, "verdict": verdict})
        return pa.array(rows, pa.struct([(n, pa.string()) for n in _JUDGED.names]))

    return pages.select("page_id", judged(F.col("url")).alias("judged")).select("page_id", "judged.*")


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Address verdicts for the ``pages`` table."""
    return judge_urls(T.read(spark, root, "pages"))
