"""A simple, unoptimized search page parser built on ``html.parser``, used as a reference for the Spark parser."""

import re
from collections import defaultdict
from html.parser import HTMLParser

WORK_TERM_PATTERN = (
    "(?:on-site|hybrid|remote"
    "|full time|part time|internship|freelance / project|freelance|contract|temporary|volunteer)"
)


class Node:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.content = []

    @property
    def raw_text(self):
        return "".join(
            part if isinstance(part, str) else part.raw_text for part in self.content
        )

    @property
    def text(self):
        return re.sub(r"\s+", " ", self.raw_text).strip()

    @property
    def ancestors(self):
        return [self.parent, *self.parent.ancestors] if self.parent else []

    @property
    def children(self):
        return [part for part in self.content if isinstance(part, Node)]

    @property
    def descendants(self):
        return [node for child in self.children for node in (child, *child.descendants)]

    def fits(self, selector):
        """Match a "tags" or "tags@attribute=substring" selector, optionally after an ancestor selector and a space."""
        ancestor_selector, _, node_selector = selector.rpartition(" ")
        tags, _, attribute_filter = node_selector.partition("@")
        name, _, substring = attribute_filter.partition("=")
        return (
            self.tag in tags.split("|")
            and (
                not attribute_filter
                or (name in self.attributes and substring in self.attributes[name])
            )
            and (
                not ancestor_selector
                or any(node.fits(ancestor_selector) for node in self.ancestors)
            )
        )

    def find(self, *selectors):
        nodes = self.descendants
        return next(
            filter(
                None,
                (
                    [node for node in nodes if node.fits(selector)]
                    for selector in selectors
                ),
            ),
            [],
        )

    def texts(self, *selectors):
        return [node.text for node in self.find(*selectors)]


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node("document")
        self.feed(re.sub(r"<[^>]*\Z", "", html))
        self.close()

    def handle_starttag(self, tag, attributes):
        node = Node(
            tag, [(name, value or "") for name, value in attributes], self.current
        )
        self.current.content.append(node)
        if tag not in ("meta", "img", "br"):
            self.current = node

    def handle_endtag(self, tag):
        open_nodes = [
            node for node in (self.current, *self.current.ancestors) if node.tag == tag
        ]
        self.current = open_nodes[0].parent if open_nodes else self.current

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.content.append(data)


TITLE_SELECTOR = "h2 a@href=/jobs/p/"


def find_cards(root):
    titles = root.find(TITLE_SELECTOR)
    headings = [node for link in titles for node in link.ancestors if node.tag == "h2"]
    outer_divs = {
        node.ancestors[1]
        for node in headings
        if [a.tag for a in node.ancestors[:2]] == ["div", "div"]
    }
    card_selectors = [
        "article@data-jobid",
        "div@data-jobid",
        "div@class=JobCard",
        "div@class=job-card",
    ]
    candidates = [
        *map(root.find, card_selectors),
        outer_divs,
        {link.ancestors[2] for link in titles},
    ]
    rule, matches = next(
        ((i, nodes) for i, nodes in enumerate(candidates, 1) if nodes), (0, [])
    )
    return rule, [
        node
        for node in root.descendants
        if node in matches and node.find(TITLE_SELECTOR)
    ]


def filter_by_pattern(pattern, texts):
    return [text for text in texts if re.search(pattern, text, re.IGNORECASE)]


def parse_card(card):
    title = card.find(TITLE_SELECTOR)[0]
    url = re.sub("^(?!http)", "https://jobs.example.com", title.attributes["href"])
    candidate_ids = [
        card.attributes.get("data-jobid"),
        *re.findall("/jobs/p/([^/?#]+)", url),
        url.rpartition("/")[2],
    ]
    links = [f"{node.attributes['href']}\n{node.text}" for node in card.find("a@href")]
    texts = card.texts("span|p|div")

    def find_link_texts(pattern):
        return [link.partition("\n")[2] for link in filter_by_pattern(pattern, links)]

    spans = [node.text for node in card.find("span") if not node.fits("h2 span")]
    fallback_location = (
        ", ".join(filter_by_pattern("^(?!.*(yrs|year)).{1,59}$", spans)[:2]) or "Egypt"
    )
    raw_location = [
        *card.texts("span@class=location", "span@class=Location"),
        fallback_location,
    ][0]
    location = re.sub(
        f"(?i)(, {WORK_TERM_PATTERN})+$", "", ", " + re.sub(" ?, ?", ", ", raw_location)
    )
    types = [
        "a@href=filters%5Btype%5D",
        "a@href=filters[type]",
        "a@href=type%5D",
        "span@class=type",
        "a@class=type",
    ]
    job_types = [
        *card.texts(*types),
        *re.findall(f"(?i)(?:^|, ?)({WORK_TERM_PATTERN})$", raw_location),
        "Unknown",
    ]

    siblings = [
        pair
        for node in (card, *card.descendants)
        for pair in zip(node.children, node.children[1:])
    ]
    icon_labels = [
        span.text
        for icon, span in siblings
        if icon.fits("i@class=fa-briefcase") and span.tag == "span"
    ]
    tags = [
        "a@href=filters%5Bskill",
        "a@href=filters[skill]",
        "a@href=skills",
        "a@class=tag",
        "a@class=Tag",
    ]
    tag_texts = card.texts(*tags, "span@class=tag a", "span@class=Tag a")
    dates = [
        "time",
        "span@class=date",
        "div@class=date",
        "span@class=Date",
        "span@class=ago",
        "div@class=ago",
    ]
    posted_dates = [
        node.attributes.get("datetime") or node.text
        for node in card.find(*dates, "span@class=post")
    ]
    short_link = rf"^(?!.*(?-i:/jobs/[pc]/|/company/)).*\n(?!{WORK_TERM_PATTERN}$|.*\d ?(yr|year)).{{1,25}}$"
    month = r"^(?=.{0,29}$).*\b(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\b"
    matches_and_fallbacks = {
        "company": (
            card.texts("a@href=/jobs/c/", "a@href=/company/"),
            [
                *find_link_texts(
                    rf"^(?!.*(?-i:/jobs/p/)).*\n(?!{WORK_TERM_PATTERN}$)."
                ),
                "Unknown",
            ],
        ),
        "experience": (
            card.texts("span@class=xp") or icon_labels,
            [*filter_by_pattern(r"^(?=.{0,49}$).*\d.*yr", texts), "Not specified"],
        ),
        "skills": (
            tag_texts and [list(filter(None, tag_texts))],
            [find_link_texts(f"^.*(skill|tag)|{short_link}")],
        ),
        "posted_date": (
            posted_dates,
            [
                *filter_by_pattern(rf"\d ?(hour|day|week|month)s? ?ago|{month}", texts),
                "Unknown",
            ],
        ),
    }
    fields = {
        name: [*matches, *fallbacks][0]
        for name, (matches, fallbacks) in matches_and_fallbacks.items()
    }
    return {
        "job_id": next(filter(None, candidate_ids), ""),
        "title": title.text,
        "url": url,
        "location": location[2:] if location else raw_location,
        "job_type": job_types[0],
        **fields,
        "company": fields["company"].removesuffix("-").strip(),
        **{
            f"{name}_guessed": not matches
            for name, (matches, _) in matches_and_fallbacks.items()
        },
    }


def parse_page(page):
    """Return a ``result_pages`` row with its status, link counts, card rule and parsed cards added."""
    root = Document(page["html"] or "").root
    rule, cards = find_cards(root)
    empty_selectors = [
        f"div@class={name}"
        for name in ("EmptyState", "empty-state", "no-results", "NoResults")
    ]
    status_conditions = {
        "failed": page["html"] is None,
        "has_jobs": root.find(TITLE_SELECTOR),
        "empty": root.find(*empty_selectors, "section@class=empty")
        or filter_by_pattern(
            "no (results|jobs|vacancies) found|0 jobs", root.texts("h1|h2|h3")
        ),
        "unrecognised": True,
    }
    return page | {
        "status": next(
            status for status, condition in status_conditions.items() if condition
        ),
        "card_rule": rule,
        "title_links": len(root.find(TITLE_SELECTOR)),
        "company_links": len(root.find("a@href=/jobs/c/")),
        "skill_links": len(
            root.find("a@href=filters%5Bskill", "a@href=filters[skill]")
        ),
        "cards": [
            page | parse_card(card) | {"card_no": card_no}
            for card_no, card in enumerate(cards, 1)
        ],
    }


def simulate_pagination(pages, max_pages):
    """Return the ``parse_page`` results in merge order, each with its outcome and previously unseen cards."""
    pages_by_fetch = sorted(pages, key=lambda page: page["page_id"])
    latest_fetch = {
        (page["scrape_id"], page["page_no"]): page for page in pages_by_fetch
    }
    pages_by_scrape = defaultdict(list)
    for page in sorted(pages, key=lambda page: page["page_no"]):
        prior_pages = pages_by_scrape[page["scrape_id"]]
        new_cards = [
            c
            for c in page["cards"]
            if all(
                c["job_id"] != seen["job_id"] for p in prior_pages for seen in p["new"]
            )
        ]
        outcome_conditions = {
            "refetched": latest_fetch[page["scrape_id"], page["page_no"]] is not page,
            "over_limit": not 1 <= page["page_no"] <= max_pages,
            "after_stop": any(
                p["outcome"] in ("empty", "exhausted") for p in prior_pages
            ),
            "failed": page["status"] == "failed",
            "empty": page["status"] == "empty",
            "exhausted": page["cards"] and not new_cards,
            "kept": True,
        }
        outcome = next(
            name for name, condition in outcome_conditions.items() if condition
        )
        prior_pages.append(
            page | {"outcome": outcome, "new": new_cards if outcome == "kept" else []}
        )
    processed_pages = [
        page for scrape_pages in pages_by_scrape.values() for page in scrape_pages
    ]
    return sorted(
        processed_pages,
        key=lambda page: (page["run_date"], page["scrape_id"], page["page_no"]),
    )


def slugify(keyword):
    return "_".join(re.findall("[a-z0-9]+", (keyword or "unknown").lower()))


def build_raw_records(pages, max_pages):
    """Return the latest card for each job, grouped by keyword slug and ordered by first appearance."""
    records = defaultdict(dict)
    for page in simulate_pagination(pages, max_pages):
        for card in page["new"]:
            records[slugify(page["keyword"])][card["job_id"]] = card
    return records
