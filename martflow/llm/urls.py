"""Judges urls by host rules and by a weighted vocabulary.

A rule for the url's host decides. Without one, the terms of a vocabulary are
searched in the whole url with one Aho-Corasick automaton: one strict term or
several different weaker terms block it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weights of terms for adult, gambling, pill and spam sites: a url is blocked at weight 3.
# Strict ones hardly mean anything else, likely ones need one more term, soft ones two more.
STRICT, LIKELY, SOFT, LIMIT = 3, 2, 1, 3
STRICT_TERMS = """
    porn porno pornos porns pornhub pornstar pornstars pornographic pornography pornografie pornographie
    pornografia pornografía xxx xvideos xnxx hentai camgirl camgirls sexcam sexcams sexchat sexshop sextoy sextoys
    sexvideo sexvideos sexfilm sexfilme sexfilms sexkontakte milf milfs blowjob blowjobs handjob creampie gangbang
    bukkake cumshot cumshots deepthroat bdsm upskirt onlyfans livesex escortservice callgirl callgirls putas
    follando tetonas baise salope salopes nutten huren fotze fotzen ficken scopare troie prostitutas
    casino casinos kasino kasinos cassino cassinos sportsbook sportsbooks bookmaker bookmakers betting
    sportwetten wettanbieter glücksspiel gluecksspiel glücksspiele gluecksspiele spielautomaten spielothek
    tragaperras tragamonedas apuestas paris-sportifs machines-a-sous scommesse apostas gokken gokkasten
    slot-machine slot-machines baccarat videopoker jackpots
    viagra cialis levitra kamagra sildenafil tadalafil vardenafil potenzmittel xanax oxycontin phentermine
    spamfarm spam-farm linkfarm link-farm linkfarms link-farms payday-loan payday-loans paydayloans
""".split()
LIKELY_TERMS = """
    sexy sexo sexe sexual-encounters erotic erotica erotik erotik-shop erotico erotique érotique erótico nude nudes
    nudity naked nackt desnuda desnudas nue nues nuda escort escorts striptease stripper strippers swinger swingers
    fetish fetisch fetiche horny geil cachondas titten tits boobs pussy cock dildo dildos vibrator vibrators
    bets gambling gamble gambler gamblers roulette ruleta blackjack jackpot bingo slots freespins free-spins wetten
    pills pillen pilules pastillas steroids steroide backlinks spam
""".split()
SOFT_TERMS = """
    adult adults adulte adultes adulto adultos sex cams webcam webcams dating singles hookup hookups hot teen teens
    girls bet poker lottery lotto loterie lotería wager odds bonus apuesta wette pari paris-en-ligne
    pill pharmacy pharma apotheke pharmacie farmacia meds prescription
""".split()
# An offer of one of these things is as clear as a strict term.
OFFERS = """free cheap cheapest buy order discount online live best win gratis kostenlos billige kaufen günstige
    gratuit gratuits acheter comprar baratas barato""".split()
OFFERED = """bet bets gambling poker roulette blackjack bingo slots jackpot sex nudes escorts cams pills meds steroids
    backlinks wetten pillen pilules pastillas""".split()
TERMS = {
    **dict.fromkeys(SOFT_TERMS, SOFT), **dict.fromkeys(LIKELY_TERMS, LIKELY), **dict.fromkeys(STRICT_TERMS, STRICT),
    **{offer + joint + thing: STRICT for offer in OFFERS for joint in ("", "-", "_", "+", " ") for thing in OFFERED},
}


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    stop = min((at for at in map(rest.find, "/?#") if at >= 0), default=len(rest))
    host, path = rest[:stop], rest[stop:]
    for mark in "?#":
        path = path.partition(mark)[0]
    return host.translate(_LOWER), path


_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def best_rule(rules: Mapping[str, Sequence[HostRule]], host: str, path: str) -> HostRule | None:
    """The longest rule that fits; of two equally long ones that with the longer host."""
    labels = host.split(".")
    fits = [rule for i in range(len(labels)) for rule in rules.get(".".join(labels[i:]), ())
            if path.startswith(rule.path)]
    return max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


def term_finder(terms: Mapping[str, int]) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for term, weight in terms.items():
        finder.add_word(term, (term, weight))
    finder.make_automaton()
    return finder


def found_terms(finder: ahocorasick.Automaton, url: str) -> dict[str, int]:
    """Terms with their weights that stand in the url with no letter next to them."""
    text = unquote(url).lower()
    hits = {}
    for last, (term, weight) in finder.iter(text):
        first = last + 1 - len(term)
        if not text[last + 1:last + 2].isalpha() and not (first and text[first - 1].isalpha()):
            hits[term] = weight
    return hits


def judge_urls(pages: DataFrame, rules: Sequence[HostRule],
               terms: Mapping[str, int] = TERMS, limit: int = LIMIT) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule``, ``verdict`` and found ``terms``.

    ``verdict`` is that of the rule; without a rule it is ``block`` if the different
    terms found weigh ``limit`` or more, else ``allow``. A null url and one without
    ``://`` have an empty host and path; the terms still count. Every row is judged
    by itself. Rules and terms go to every task, so they must fit in memory there.
    """
    by_host: dict[str, list[HostRule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    terms = dict(terms)
    schema = pa.schema([("page_id", pa.int64()), ("host", pa.string()), ("path", pa.string()),
                        ("rule", pa.string()), ("verdict", pa.string()),
                        ("terms", pa.list_(pa.string()))])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = term_finder(terms)
        for batch in batches:
            rows = []
            for page_id, url in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                host, path = split_url(url)
                rule = best_rule(by_host, host, path)
                hits = found_terms(finder, url or "")
                verdict = "block" if sum(hits.values()) >= limit else "allow"
                rows.append((page_id, host, path, rule and rule.host + rule.path,
                             rule.verdict if rule else verdict, sorted(hits)))
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, "
               "terms array<string>")
