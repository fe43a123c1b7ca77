"""Writes web pages whose main text is known, to teach a block labeller with.

Pages differ in their parts, in the order of these, and in whether elements or class names
tell them apart. Their words are invented, but for those that parts of pages often hold.
"""

from __future__ import annotations

import random

# Elements, class names and typical words of the parts of a page.
PARTS = {
    "menu": ("nav nav ul div header", "nav menu navbar navigation topnav breadcrumb breadcrumbs toolbar links",
             "Home News Sport Contact About Blog Shop Help Inicio Accueil Startseite Kontakt Menu Archive"),
    "header": ("header header div", "header masthead top logo site-title branding tagline site-header",
               "Login Welcome Search Daily Online Portal Magazin Journal Register"),
    "advert": ("div div aside section", "ad ads advert advertisement sponsored promo banner ad-slot adsense",
               "Advertisement Sponsored Anzeige Publicidad Publicité Buy Sale Offer Free Discount"),
    "notice": ("div section div", "cookie cookies consent notice alert gdpr newsletter popup modal message",
               "We use cookies Accept Privacy Subscribe newsletter Wir verwenden Akzeptieren Aceptar Accepter"),
    "sidebar": ("aside aside div section", "sidebar widget related recommended popular trending share social tags",
                "Related Popular Share Tweet More Read Tags Recent Mehr Lire aussi Relacionado"),
    "comments": ("section div ol ul", "comments comment comment-list replies responses discussion disqus",
                 "Comments Reply says Antworten Kommentare Commentaires Répondre Comentarios Responder thanks agree"),
    "form": ("form form div", "form search login signup subscribe contact-form",
             "Name Email Password Submit Send Search Message Senden Enviar Envoyer"),
    "footer": ("footer footer div", "footer copyright legal bottom colophon site-info site-footer",
               "© Copyright All rights reserved Privacy Terms Imprint Impressum Datenschutz Mentions légales"),
}
MAIN = ("article article main div section", "article content post entry story body text main article-body "
        "post-content entry-content page-content")
NEUTRAL = "wrap wrapper container row col inner box block section item grid c1 x7 module"
SYLLABLES = "an be ción der en er fa gu hi in ko lei ment no ou pa que ra sch ti tion un vo wa zu é".split()


class Writer:
    """Writes one page after the other from a seeded source of chance."""

    def __init__(self, seed: int):
        self.chance = random.Random(seed)

    def words(self, least: int, most: int, typical: str = "") -> str:
        pick = self.chance
        known = typical.split()
        words = [pick.choice(known) if known and pick.random() < 0.5 else
                 "".join(pick.choices(SYLLABLES, k=pick.randint(1, 3)))
                 for _ in range(pick.randint(least, most))]
        return " ".join(words).capitalize() + pick.choice(["", ".", "."])

    def element(self, tags: str, names: str, inner: str, named: float = 0.6) -> str:
        """An element around ``inner``; one without a telling tag always has a telling name."""
        pick = self.chance
        tag = pick.choice(tags.split())
        name = ""
        if pick.random() < named or tag in ("div", "section", "ul", "ol"):
            name = f' {pick.choice(["class", "class", "id"])}="{pick.choice(names.split())}"'
        elif pick.random() < 0.3:
            name = f' class="{pick.choice(NEUTRAL.split())}"'
        return f"<{tag}{name}>{inner}</{tag}>"

    def boxed(self, inner: str) -> str:
        """``inner`` in up to two elements that say nothing."""
        for _ in range(self.chance.choice([0, 0, 1, 2])):
            inner = f'<div class="{self.chance.choice(NEUTRAL.split())}">{inner}</div>'
        return inner

    def part(self, kind: str) -> str:
        pick = self.chance
        tags, names, typical = PARTS[kind]
        if kind == "comments":
            inner = f"<h3>{self.words(1, 3, typical)}</h3>" * pick.randint(0, 1) + "".join(
                self.element("div li article", "comment comment-body reply", self.boxed(
                    "".join(f"<p>{self.words(2, 50, typical)}</p>" for _ in range(pick.randint(1, 2)))))
                for _ in range(pick.randint(1, 5)))
        elif kind == "form":
            inner = "".join(f"<label>{self.words(1, 2, typical)}</label><input>" for _ in range(pick.randint(0, 3)))
            inner += f"<button>{self.words(1, 2, typical)}</button>"
        elif kind == "menu" or pick.random() < 0.3:
            inner = "".join(f'<li><a href="/">{self.words(1, 3, typical)}</a></li>'
                            for _ in range(pick.randint(2, 9)))
            inner = inner if tags.startswith("nav") and pick.random() < 0.3 else f"<ul>{inner}</ul>"
        else:
            wrap = pick.choice(["{}", "{}", "<p>{}</p>", "<span>{}</span>", "<h2>{}</h2>", "<a href='/'>{}</a>"])
            inner = "".join(wrap.format(self.words(1, 25, typical)) for _ in range(pick.randint(1, 3)))
        return self.element(tags, names, self.boxed(inner))

    def main(self) -> tuple[str, list[str]]:
        """The article, at times with parts that do not belong to it, and its blocks."""
        pick = self.chance
        texts, inner = [], []

        def add(tag: str, least: int, most: int) -> str:
            # Articles use the typical words of other parts as well.
            typical = PARTS[pick.choice(list(PARTS))][2] if pick.random() < 0.15 else ""
            texts.append(self.words(least, most, typical))
            return f"<{tag}>{texts[-1]}" + f"</{tag}>" * (pick.random() < 0.9)

        title = add("h1", 2, 10)
        inner.append(f"<header>{title}</header>" if pick.random() < 0.2 else title)
        for _ in range(pick.choice([1, 2, 4, 8, 20])):
            kind = pick.random()
            if kind < 0.75:
                inner.append(add("p", *pick.choice([(1, 6), (5, 30), (20, 90)])))
            elif kind < 0.83:
                inner.append(add(pick.choice(["h2", "h3"]), 1, 7))
            elif kind < 0.89:
                inner.append("<ul>" + "".join(add("li", 1, 15) for _ in range(pick.randint(1, 5))) + "</ul>")
            elif kind < 0.92:
                inner.append(add("blockquote", 4, 30))
            elif kind < 0.95:
                inner.append("<table><tr>" + add("td", 1, 5) + add("td", 1, 5) + "</tr></table>")
            else:
                inner.append(self.part(pick.choice(["advert", "sidebar", "form", "notice"])))
        return self.element(*MAIN, self.boxed("".join(inner))), texts

    def page(self) -> tuple[str, list[str]]:
        """A page and the blocks of its main text."""
        pick = self.chance
        main, texts = self.main()
        before = [self.part(k) for k in ("header", "menu", "notice", "advert", "form", "sidebar", "menu")
                  if pick.random() < 0.4]
        after = [self.part(k) for k in ("advert", "comments", "sidebar", "form", "notice", "footer")
                 if pick.random() < 0.45]
        pick.shuffle(before)
        body = "".join([*before, self.boxed(main), *after])
        return f"<html><head><title>{self.words(2, 6)}</title></head><body>{self.boxed(body)}</body></html>", texts


def sample_pages(count: int, seed: int = 1) -> list[tuple[str, list[str]]]:
    writer = Writer(seed)
    return [writer.page() for _ in range(count)]
