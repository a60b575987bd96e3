"""Synthetic web pages in varied layouts, labelled with their main text."""

from random import Random

from tastemesh.llm.starter import prose

# Maps each page section to its semantic tag and commonly used CSS class names.
_SECTION_MARKUP = {
    "advert": ("div", ["ad", "advert", "sponsored", "promo-box"]),
    "article": (
        "article",
        ["post", "entry", "story", "content", "main-content", "post has-comments"],
    ),
    "body": ("div", ["entry-content", "article-body", "text"]),
    "comment": ("article", ["comment", "reply", "comment-body"]),
    "comments": ("section", ["comments", "discussion", "post-comments"]),
    "footer": ("footer", ["footer", "site-footer", "legal"]),
    "header": ("header", ["masthead", "site-header", "topbar"]),
    "main": ("main", ["main", "container", "row", "content has-sidebar"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs", "main-nav"]),
    "notice": ("div", ["cookie-notice", "consent", "alert"]),
    "related": ("aside", ["related", "share", "tags", "post-meta"]),
    "sidebar": ("aside", ["sidebar", "widget", "rail"]),
    "title": ("header", ["entry-header", "title"]),
    "wrapper": (
        "div",
        ["page", "wrapper", "container", "layout with-sidebar", "nav-closed"],
    ),
}
_WRAPPER_TEMPLATES = [
    "<section>{}</section>",
    "<div>{}</div>",
    '<div class="block">{}</div>',
]
_NOTICES = [
    "We use cookies.",
    "Subscribe to our newsletter.",
    "Log in to go on.",
    "",
    "",
]


def generate_labelled_pages(count: int = 1200, seed: int = 0) -> list[tuple[str, str]]:
    """Generate pages as ``(html, main_text)`` pairs."""
    rng = Random(seed)
    return [_PageBuilder(rng).write() for _ in range(count)]


class _PageBuilder:
    """Builds one page using semantic tags, descriptive or random class names, or plain divs."""

    def __init__(self, rng: Random):
        self.draw, self.lines = rng, []
        self.marking = rng.choice(
            ["tags", "tags", "names", "names", "idle", "none", "any", "any"]
        )
        self.holder = rng.choice(_WRAPPER_TEMPLATES) if rng.random() < 0.1 else "{}"
        self.idle_names = {
            section: f"{prose.word(rng)}{rng.randrange(99)}"
            for section in _SECTION_MARKUP
        }

    def write(self) -> tuple[str, str]:
        rng = self.draw
        site_name = prose.generate_phrase(self.draw, 1, 2)
        headline = prose.generate_phrase(rng, 1, 12) + self.maybe(0.3, ".")
        title = rng.choice([headline, headline, f"{headline} | {site_name}", site_name])
        article = self.article(headline) if rng.random() < 0.96 else ""
        main_column = (
            self.maybe(0.3, self.advert()) + article + self.maybe(0.3, self.related())
        )
        main_column += self.maybe(0.45, self.comments())
        columns = [self.wrap(0.5, "main", main_column), self.maybe(0.5, self.sidebar())]
        rng.shuffle(columns)
        notices = [self.maybe(0.5, self.notice()), ""]
        rng.shuffle(notices)
        header = self.maybe(0.6, self.header(site_name)) + self.maybe(0.7, self.menu())
        footer = self.maybe(0.2, self.form()) + self.maybe(0.9, self.footer(site_name))
        body = header + self.wrap(0.3, "wrapper", "".join(columns)) + footer
        if rng.random() < 0.15:
            header, footer = (
                rng.choice([section, prose.generate_sentences(rng, 2)])
                for section in (header, footer)
            )
            columns = [
                section or prose.generate_sentences(rng, 2) for section in columns
            ]
            body = f"<table><tr><td>{header}<tr><td>{'<td>'.join(columns)}<tr><td>{footer}</table>"
        body = notices[0] + body + notices[1]
        body = (
            f"<form>{body}</form>"
            if rng.random() < 0.03
            else self.wrap(0.3, "wrapper", body)
        )
        if rng.random() < 0.06:
            return article, "\n".join(self.lines)
        html = f"<html><head><title>{title}</title></head><body>{body}</body></html>"
        return html, "\n".join(self.lines)

    def article(self, headline: str) -> str:
        rng, header = self.draw, ""
        if rng.random() < 0.9:
            header = self.line(rng.choice(["h1", "h1", "h1", "h2"]), headline)
            byline = f'<p class="byline">{prose.generate_phrase(rng, 2, 5)}</p>'
            header = self.wrap(0.15, "title", header + self.maybe(0.1, byline))
        tag = rng.choice(["p"] * 7 + ["div"])
        if rng.random() < 0.08:
            self.lines.append(prose.generate_sentences(rng, 30))
            sections = [self.lines[-1]]
        else:
            sections = [self.blocks(tag) for _ in range(rng.choice([1, 1, 2, 2, 3]))]
        if len(sections) > 1 and rng.random() < 0.6:
            if rng.random() < 0.5:
                header, sections[0] = "", header + sections[0]
            wrapper = rng.choice(_WRAPPER_TEMPLATES)
            sections = [
                wrapper.format(section) + self.maybe(0.3, self.advert())
                for section in sections
            ]
        footer = self.maybe(0.15, self.related()) + self.maybe(0.12, self.comments())
        content = header + self.wrap(0.3, "body", "".join(sections)) + footer
        return self.wrap(0.93, "article", content)

    def blocks(self, tag: str) -> str:
        rng = self.draw
        html = self.line(tag, prose.generate_sentences(rng, rng.choice([1, 4, 12])))
        for _ in range(rng.choice([0, 1, 2, 3, 5, 8])):
            match rng.randrange(20):
                case 0 | 1:
                    html += self.line(
                        rng.choice(["h2", "h3"]), prose.generate_phrase(rng, 1, 7)
                    )
                case 2:
                    html += f"<ul>{self.short_lines('li', 14)}</ul>"
                case 3:
                    quote_html = self.line("p", prose.generate_sentences(rng, 2))
                    html += f"<blockquote>{quote_html}</blockquote>"
                case 4:
                    quote_tag = rng.choice(["blockquote", "pre"])
                    html += self.line(quote_tag, prose.generate_sentences(rng, 2))
                case 5:
                    rows = (f"<tr>{self.short_lines('td', 3)}</tr>" for _ in range(2))
                    html += f"<table>{''.join(rows)}</table>"
                case 6 | 7:
                    html += rng.choice(
                        [self.advert, self.advert, self.related, self.form]
                    )()
                case 8 | 9:
                    html += self.line(
                        tag, prose.generate_phrase(rng, 1, 5) + self.maybe(0.7, ".")
                    )
                case _:
                    html += self.line(tag, prose.generate_sentences(rng, 6))
        return html

    def short_lines(self, tag: str, max_words: int) -> str:
        count = self.draw.randint(2, 4)
        return "".join(
            self.line(tag, prose.generate_phrase(self.draw, 1, max_words))
            for _ in range(count)
        )

    def line(self, tag: str, text: str) -> str:
        """Record and render a main text block, sometimes with a link or boilerplate-like suffix."""
        words = (
            text + self.maybe(0.1, self.draw.choice([" |", " 24", " related", " *"]))
        ).split()
        self.lines.append(" ".join(words))
        if len(words) > 4 and self.draw.random() < 0.25:
            start = self.draw.randrange(len(words) - 3)
            words[start : start + 3] = [
                f'<a href="/">{" ".join(words[start : start + 3])}</a>'
            ]
        block = f"<{tag}{self.maybe(0.05, ' class=lead')}>{' '.join(words)}</{tag}>"
        return self.holder.format(block) if tag == "p" else block

    def header(self, site_name: str) -> str:
        tag = self.draw.choice(["h1", "div", "div", "p"])
        name_html = self.draw.choice([site_name, f'<a href="/">{site_name}</a>'])
        extra_html = self.maybe(0.4, self.aside(1)) + self.maybe(0.4, self.menu())
        return self.part("header", f"<{tag}>{name_html}</{tag}>{extra_html}")

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def related(self) -> str:
        return self.part("related", self.heading("Related") + self.links(9))

    def advert(self) -> str:
        label = self.maybe(0.3, self.draw.choice(["Advertisement ", "Sponsored: "]))
        content = self.draw.choice(
            [self.aside(3), self.link(12), prose.generate_sentences(self.draw, 3)]
        )
        return self.part("advert", label + content)

    def notice(self) -> str:
        text = f"{prose.generate_sentences(self.draw, 2)} {self.draw.choice(_NOTICES)}"
        text = self.draw.choice([text, f"<p>{text}</p>"])
        if self.draw.random() < 0.15:
            return f"<div hidden>{text}</div>"
        button = self.draw.choice(["<button>OK</button>", self.link(2), ""])
        return self.part("notice", text + button)

    def form(self) -> str:
        controls = f"<label>{prose.generate_phrase(self.draw, 1, 6)}</label><input><button>Send</button>"
        return (
            f"<form>{self.maybe(0.5, self.aside(2))}{self.maybe(0.8, controls)}</form>"
        )

    def sidebar(self) -> str:
        choices = [
            self.links(7),
            self.aside(9),
            self.aside(3),
            self.advert(),
            self.form(),
        ]
        widgets = self.draw.sample(choices, self.draw.randint(1, 3))
        widgets = (self.heading("About") + widget for widget in widgets)
        return self.part(
            "sidebar", "".join(self.wrap(0.3, "related", widget) for widget in widgets)
        )

    def comments(self) -> str:
        rng, html = self.draw, ""
        template = rng.choice(
            [
                "<p>{1}</p>",
                "<b>{0}</b><p>{1}</p>",
                "<div>{0} wrote</div><p>{1}</p>",
                "{0}: {1}",
            ]
        ) + self.maybe(0.3, '<a href="/">Reply</a>')
        use_list = rng.random() < 0.25
        use_wrapper = rng.random() < 0.75
        for _ in range(rng.randint(1, 5)):
            author = prose.generate_phrase(rng, 1, 2)
            comment = template.format(
                author, prose.generate_sentences(rng, rng.choice([3, 12]))
            )
            html += (
                f"<li>{comment}</li>"
                if use_list
                else self.wrap(use_wrapper, "comment", comment)
            )
        html = self.heading("Comments") + (f"<ol>{html}</ol>" if use_list else html)
        return self.part("comments", html + self.maybe(0.3, self.form()))

    def footer(self, site_name: str) -> str:
        legal_text = self.maybe(0.7, f"&copy; {site_name} ") + prose.generate_sentences(
            self.draw, 3
        )
        legal_text = self.draw.choice([legal_text, f"<p>{legal_text}</p>"])
        return self.wrap(0.8, "footer", self.maybe(0.4, self.links(2)) + legal_text)

    def links(self, max_words: int) -> str:
        links = [self.link(max_words) for _ in range(self.draw.randint(1, 5))]
        list_html = f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self.draw.choice([list_html, list_html, " | ".join(links)])

    def link(self, max_words: int) -> str:
        return f'<a href="/">{prose.generate_phrase(self.draw, 1, max_words)}</a>'

    def heading(self, default_text: str) -> str:
        text = self.draw.choice([default_text, prose.generate_phrase(self.draw, 1, 3)])
        return self.maybe(0.6, f"<h3>{text}</h3>")

    def aside(self, max_sentences: int) -> str:
        return f"<p>{prose.generate_sentences(self.draw, max_sentences)}</p>"

    def part(self, section: str, content: str) -> str:
        tag, classes = _SECTION_MARKUP[section]
        markup_style = self.marking
        if markup_style == "any":
            markup_style = self.draw.choice(["tags", "names", "idle"])
        semantic_class = f' class="{self.draw.choice(classes)}"'
        if markup_style == "tags":
            include_class = tag in ("div", "section") or self.draw.random() < 0.3
            return f"<{tag}{semantic_class if include_class else ''}>{content}</{tag}>"
        random_class = f' class="{self.idle_names[section]}"'
        return f"<div{ {'names': semantic_class, 'idle': random_class, 'none': ''}[markup_style] }>{content}</div>"

    def wrap(self, probability: float, section: str, content: str) -> str:
        return (
            self.part(section, content) if self.draw.random() < probability else content
        )

    def maybe(self, probability: float, text: str) -> str:
        return text if self.draw.random() < probability else ""
