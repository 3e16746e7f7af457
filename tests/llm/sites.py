"""Synthetic web pages in several markup styles, paired with their expected article text."""

import random

from tests.llm.corpora import generate_text

STYLES = ("semantic", "named", "compound", "anonymous")

# Opening tags per page region for the first three styles. "anonymous" uses random class names.
_OPENING_TAGS = {
    "header": ("header", "div id=header", "div class='site-header main-header'"),
    "menu": ("nav", "div class=menu", "div class=mainnav role=navigation"),
    "crumbs": ("nav", "div class=breadcrumbs", "div class=crumbs"),
    "notice": ("div role=alertdialog", "div id=cookie-banner", "div class=cookiebar"),
    "main": ("main", "div id=content", "div class=content-sidebar-wrap"),
    "article": (
        "article",
        "div class=post",
        "div class='hentry tag-social has-comments'",
    ),
    "body": ("section", "div class=text", "div class=entry-content"),
    "advert": ("aside", "div class=advert", "div class=adslot"),
    "sharing": ("footer", "div class=share", "div class=sharebar"),
    "sidebar": ("aside", "div id=sidebar", "div class=rightsidebar"),
    "comments": ("section id=comments", "div class=comments", "div class=commentlist"),
    "comment": ("article", "div class=comment", "div class=item"),
    "form": ("form", "form", "div class=newsletterbox"),
    "footer": ("footer", "div id=footer", "div class=pagefooter"),
}


class SiteGenerator:
    """Generates random HTML pages in a given markup style."""

    def __init__(self, style: str, seed: int = 0):
        self._style = STYLES.index(style)
        self._dice = random.Random(seed)

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and article text."""
        part, maybe = self._part, self._sometimes
        article, blocks = self._article()
        header = part(
            "header", f"<a href=/>{self._words(1, 2)}</a>", part("menu", self._links(2))
        )
        notice = part(
            "notice", f"<p>{self._sentence(10, 40)}</p><button>Agree</button>"
        )
        about = maybe(f"<p>{self._sentence(20, 60)}</p>")
        sidebar = part(
            "sidebar", f"<h3>{self._words(1, 2)}</h3>", about, self._links(8)
        )
        form = part(
            "form", f"<p>{self._sentence(5, 15)}</p><input name=e><button>Send</button>"
        )
        breadcrumbs = part("crumbs", "<a href=/>Home</a> &gt; <a href=/news>News</a>")
        main = part(
            "main", maybe(breadcrumbs), article, maybe(self._comments()), maybe(form)
        )
        footer = part(
            "footer", maybe(self._links(2)), f"<p>&copy; {self._sentence(4, 25)}</p>"
        )
        columns = self._dice.sample([main, maybe(sidebar)], 2)
        return "".join([maybe(notice), header, *columns, footer]), "\n".join(blocks)

    def _article(self) -> tuple[str, list[str]]:
        blocks = []

        def add_block(tag: str, text: str) -> str:
            blocks.append(text)
            first, space, rest = text.partition(" ")
            inline = self._dice.choice(
                ["b", "em", "span", "a href=/more" if rest else "i"]
            )
            return (
                f"<{tag}><{inline}>{first}</{inline.split()[0]}>{space}{rest}</{tag}>\n"
            )

        title = add_block(self._dice.choice(["h1", "h1", "h2"]), self._words(3, 9))
        body = [add_block("p", self._sentence(15, 90))]
        for _ in range(self._dice.randint(0, 10)):
            match self._dice.randrange(9):
                case 0:
                    body.append(add_block("h2", self._words(2, 5)))
                case 1:
                    body += [
                        "<ul>",
                        *(add_block("li", self._words(2, 12)) for _ in range(4)),
                        "</ul>",
                    ]
                case 2:
                    body.append(add_block("blockquote", self._sentence(8, 30)))
                case 3 if STYLES[self._style] != "anonymous":
                    body.append(self._part("advert", self._sentence(5, 30)))
            body.append(add_block("p", self._sentence(2, 90)))
        content = self._dice.choice(["".join(body), self._part("body", *body)])
        share_links = self._sometimes(self._part("sharing", self._links(1)))
        return self._part("article", title, content, share_links), blocks

    def _comments(self) -> str:
        comments = (
            self._part(
                "comment", f"<b>{self._words(1, 2)}</b><p>{self._sentence(8, 100)}</p>"
            )
            for _ in range(self._dice.randint(2, 15))
        )
        return self._part("comments", self._sometimes("<h3>Comments</h3>"), *comments)

    def _part(self, region: str, *content: str) -> str:
        opening_tag = (
            *_OPENING_TAGS[region],
            f"div class=c{self._dice.randrange(100)}",
        )[self._style]
        return f"<{opening_tag}>{''.join(content)}</{opening_tag.split()[0]}>\n"

    def _links(self, max_words: int) -> str:
        labels = (self._words(1, max_words) for _ in range(self._dice.randint(2, 12)))
        return (
            f"<ul>{''.join(f'<li><a href=/page>{label}</a>' for label in labels)}</ul>"
        )

    def _sometimes(self, markup: str) -> str:
        return self._dice.choice([markup, ""])

    def _words(self, min_words: int, max_words: int) -> str:
        return generate_text(self._dice, self._dice.randint(min_words, max_words))

    def _sentence(self, min_words: int, max_words: int) -> str:
        return f"{self._words(min_words, max_words).capitalize()}."
