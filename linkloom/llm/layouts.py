"""Synthetic labelled pages in common layouts, for training an extractor without manual labels.

Only the page structure matters, so the text is random filler. A region is marked by a semantic HTML
element, by a descriptive class name, or not at all, so that the model learns to recognise menus and
comments by their structure as well as by their names.
"""

from __future__ import annotations

import random
import string

from linkloom.llm.dom import CUES

# The semantic HTML element for each region type that has one.
_REGION_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_INSERTS = ["h2", "h2", "h3", "pre", "list", "list", "quote", "table", "figure"]


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a random page and return its HTML and main text."""
    return _LayoutGenerator(seed).page()


def _unwrap_div(region: str) -> str:
    """Strip a single plain ``div`` wrapper, which is redundant inside a table cell."""
    open_tag = '<div class="">'
    is_single_div = (
        region.startswith(open_tag)
        and region.endswith("</div>")
        and region.count("<div") == 1
    )
    return (
        region.removeprefix(open_tag).removesuffix("</div>")
        if is_single_div
        else region
    )


class _LayoutGenerator:
    def __init__(self, seed: int) -> None:
        self._draw = random.Random(seed)
        self._semantic = self._draw.choice([0, 0, 0.6, 1])
        self._named = self._draw.choice([0, 0.6, 1, 1])
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        headline = self._words(1, 11) + "." * self._chance(0.2)
        site_name = self._words(1, 2)
        comments = self._comments() * self._chance(0.55)
        comments_in_article = self._chance(0.25)
        main_column = self._article(
            headline, comments * comments_in_article
        ) + self._extras(0.3)
        main_column += comments * (not comments_in_article)
        if self._chance(0.5):
            main_column = self._region("content", main_column, "main")
        columns = [
            main_column,
            self._draw.choice([self._sidebar(), self._sidebar(), self._menu(), "", ""]),
        ]
        self._draw.shuffle(columns)
        top = self._extras(0.2) + self._header(site_name) * self._chance(0.6)
        top += self._menu() * self._chance(0.7) + self._extras(0.5)
        bottom = self._extras(0.3) + self._footer() * self._chance(0.9)
        body = top + self._wrapped("".join(columns)) + bottom
        if self._chance(0.1):
            rows = [
                "<td>".join(map(_unwrap_div, cells))
                for cells in ([top], columns, [bottom])
            ]
            body = f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"
        if self._chance(0.05):
            self._main.clear()
            body = self._article(headline, "")
        title = self._draw.choice(
            [headline, headline, f"{headline} | {site_name}", site_name, ""]
        )
        html = f"<html><head><title>{title}</title></head><body>{self._wrapped(body)}</body>"
        return html, "\n".join(self._main)

    def _article(self, headline: str, comments: str) -> str:
        if self._chance(0.03 * self._named):
            return ""
        heading = ""
        if self._chance(0.85):
            heading = self._kept(self._draw.choice(["h1"] * 6 + ["h2"]), headline)
            heading = self._region("header", heading) if self._chance(0.2) else heading
        tag = self._draw.choice(["p"] * 7 + ["div", "br"])
        boilerplate_prob = self._draw.choice([0, 0, 0.2])
        insert_prob = self._draw.choice([0, 0.15, 0.4])
        sections = [
            "".join(
                self._passage(tag, insert_prob) + self._extras(boilerplate_prob)
                for _ in range(self._draw.choice([1, 2, 3, 5, 8, 12]))
            )
            for _ in range(self._draw.choice([1, 1, 1, 1, 2, 3]))
        ]
        if len(sections) > 1:
            section_tag = self._draw.choice(["section", "div"])
            sections = [
                f"<{section_tag}>{section}</{section_tag}>{self._extras(boilerplate_prob)}"
                for section in sections
            ]
        body = "".join(sections)
        body = heading + (self._region("content", body) if self._chance(0.35) else body)
        body += self._extras(0.2) + self._footer() * self._chance(0.08) + comments
        return body if self._chance(0.08) else self._region("content", body, "article")

    def _passage(self, tag: str, insert_prob: float) -> str:
        if not self._chance(insert_prob):
            return self._kept(
                tag, self._sentence(1, self._draw.choice([4, 25, 60, 60, 140]))
            )
        match self._draw.choice(_INSERTS):
            case "list":
                items = (
                    self._kept("li", self._sentence(1, 16)) for _ in self._times(2, 6)
                )
                return "<{0}>{1}</{0}>".format(
                    self._draw.choice(["ul", "ol"]), "".join(items)
                )
            case "quote" if self._chance(0.5):
                return (
                    f"<blockquote>{self._kept('p', self._sentence(5, 40))}</blockquote>"
                )
            case "quote":
                return self._kept("blockquote", self._sentence(5, 40))
            case "table":
                rows = (("th", "th"), ("td", "td"), ("td", "td"))
                cells = (
                    [self._kept(cell_tag, self._words(1, 4)) for cell_tag in row]
                    for row in rows
                )
                return (
                    f"<table>{''.join('<tr>' + ''.join(row) for row in cells)}</table>"
                )
            case "figure":
                return f"<figure><img>{self._kept('figcaption', self._sentence(3, 15))}</figure>"
            case other_tag:
                return self._kept(other_tag, self._sentence(1, 9))

    def _kept(self, tag: str, text: str) -> str:
        self._main.append(text)
        words = text.split()
        if len(words) > 3 and self._chance(0.25):
            link_start = self._draw.randrange(len(words) - 2)
            words[link_start] = f'<a href="/">{words[link_start]}'
            words[link_start + self._draw.randrange(3)] += "</a>"
        return f"<{tag}>{' '.join(words)}</{tag}>".replace("</br>", "<br>")

    def _extras(self, probability: float) -> str:
        if not self._chance(probability):
            return ""
        region_type = self._draw.choice(
            ["advert", "advert", "advert", "notice", "form", "sidebar", "menu"]
        )
        if region_type in ("sidebar", "menu") and self._chance(0.7):
            return self._region(region_type, self._heading() + self._links())
        text = self._sentence(2, 25) + f" {self._link(2)}" * self._chance(0.4)
        return self._region(
            region_type, f"<p>{text}</p>" if self._chance(0.4) else text
        )

    def _header(self, site_name: str) -> str:
        tag = self._draw.choice(["h1", "h2", "div", "span", "span"])
        title = self._draw.choice(
            [f'<a href="/">{site_name}</a>', site_name, site_name, self._sentence(2, 8)]
        )
        tagline = f"<p>{self._sentence(3, 14)}</p>" * self._chance(0.4)
        menu = self._menu() * self._chance(0.4)
        return self._region("header", f"<{tag}>{title}</{tag}>{tagline}{menu}")

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _sidebar(self) -> str:
        widgets = (
            self._heading()
            + (self._links() if self._chance(0.6) else self._paragraphs(2))
            for _ in self._times(1, 3)
        )
        inner_html = "".join(map(self._wrapped, widgets))
        if self._chance(0.15):
            teaser = f"<h3>{self._link(8)}</h3>{self._paragraphs(1)}"
            inner_html += self._region("content", teaser, "article")
        return self._region("sidebar", inner_html + self._extras(0.3))

    def _footer(self) -> str:
        text = "&copy; " * self._chance(0.6) + self._sentence(3, 30)
        text = f"<p>{text}</p>" if self._chance(0.5) else text
        return self._region("footer", self._links(2) * self._chance(0.4) + text)

    def _comments(self) -> str:
        has_author = self._chance(0.7)
        has_reply_link = self._chance(0.4)
        has_wrapper = self._chance(0.85)
        semantic_tag = self._draw.choice(["article", "li", None, None])

        def generate_comment() -> str:
            html = (
                f"<div><b>{self._words(1, 3)}</b></div>" * has_author
                + self._paragraphs(2)
            )
            html += self._link(1) * has_reply_link
            return self._region("comment", html, semantic_tag) if has_wrapper else html

        comments = "".join(generate_comment() for _ in self._times(1, 6))
        return self._region("comment", self._heading() + comments, "section")

    def _region(
        self, region_type: str, inner_html: str, semantic_tag: str | None = None
    ) -> str:
        semantic_tag = semantic_tag or _REGION_TAGS.get(region_type)
        tag = semantic_tag if semantic_tag and self._chance(self._semantic) else "div"
        has_class_name = self._chance(
            self._named * (1 if tag == "div" or region_type == "comment" else 0.3)
        )
        class_name = (
            self._draw.choice(CUES[region_type].split()) if has_class_name else ""
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        if self._chance(0.04):
            return self._region(
                self._draw.choice(["sidebar", "form", "content"]), inner_html
            )
        return f"<div>{inner_html}</div>" if self._chance(0.35) else inner_html

    def _heading(self) -> str:
        tag = self._draw.choice(["h2", "h3", "h3", "h4"])
        return f"<{tag}>{self._words(1, 3)}</{tag}>" * self._chance(0.65)

    def _paragraphs(self, max_count: int) -> str:
        return "".join(
            f"<p>{self._sentence(3, 50)}</p>" for _ in self._times(1, max_count)
        )

    def _links(self, max_words: int = 9) -> str:
        links = [self._link(max_words) for _ in self._times(1, 6)]
        if self._chance(0.3):
            return self._draw.choice([" ", " | "]).join(links)
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._chance(0.8)

    def _words(self, min_words: int, max_words: int) -> str:
        word = "".join(
            self._draw.choices(string.ascii_lowercase, k=self._draw.randint(4, 6))
        )
        return " ".join([word] * self._draw.randint(min_words, max_words))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._draw.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
