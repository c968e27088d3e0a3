"""Extract the main text of web pages with a linear-chain conditional random field (CRF) over their leaf blocks.

Each block is labelled as before the article, main text, an interruption within the article, or after it. Features come
from the block's text and its ancestors' tags and names. Transitions add sequence context: an article is one span, so
fluent prose after its end is a comment. Viterbi decoding then picks the best label sequence for the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvoice.llm.arrays import map_texts, apply_text_defaults, sanitize_text
from parcelvoice.llm.crf import Crf, fit_crf
from parcelvoice.llm.html_blocks import HEADINGS, Element, Page
from parcelvoice.session import repartition_fixed
from parcelvoice.sources.tasks import flat_map

STATES = AHEAD, MAIN, INTERRUPTION, BEHIND = range(4)

# Tags, and words in class, id and role attributes, that commonly indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright discussion disqus footer gdpr "
    "hidden legal login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "recommended related replies reply responses search share sharedaddy sharing sidebar signup social sponsor "
    "sponsored subscribe tags teaser teasers toolbar widget".split()
)
# Words that are typical of notices, forms and comment headings.
BOILERPLATE_CUE = re.compile(
    r"©|advertis|comment|cookie|copyright|newsletter|privacy|reply|share|sign (?:in|up)|sponsor|subscribe"
)
# Matches a comment section heading in English, German, French or Spanish.
COMMENTS_HEADING = re.compile(
    r"(?:\d+ |no |one |all |readers?'? |user )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)[\W\d]*"
    r"|(?:\d+|one) (?:comments?|responses?|thoughts?|repl(?:y|ies))(?: (?:on|to) .*)?"
    r"|(?:leave|add|post) a (?:comment|reply)\W*",
    re.IGNORECASE,
)
# Separates the headline from the site name in a page title.
TITLE_SEPARATOR = re.compile(r" [-|–—·»] |: ")

# Maximum ancestor markers per block, nearest first. Bounds the cost of deeply nested markup.
MAX_ANCESTOR_MARKERS = 24
CONTAINER_FEATURES = ("around=article", "around=main")
DECODE_BATCH_BYTES = 1 << 20


def label_by_markup(pages: DataFrame, max_pages: int = 500) -> DataFrame:
    """Derive weak labels (``html``, ``main_text``) from pages that wrap their article in ``article`` or ``main``.

    Considers a hash-based sample of up to ``max_pages`` pages. The main text is that element's content, excluding
    anything marked as boilerplate.
    """

    def label_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_text_by_markup(Page(page)) for page in html.to_pylist()],
            pa.string(),
        )

    sampled_df = _sample_pages(
        pages.select(sanitize_text("html").alias("html")), max_pages
    )
    return sampled_df.withColumn(
        "main_text", map_texts("html", lambda: label_batch, "string")
    ).filter("main_text != ''")


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 1_500, max_blocks: int = 1_000
) -> Crf:
    """Train the CRF on pages (``html``) and their ``main_text``, which has one target block per line.

    Samples up to ``max_pages`` pages by hash and skips those with more than ``max_blocks`` blocks. Each page is
    augmented with a copy whose containers are unnamed ``div`` elements, so the model generalizes to sites without
    semantic markup. A null ``main_text`` means the page is unlabelled. A model trained on no pages extracts nothing.
    """

    def build_examples(
        html: str, main_text: str
    ) -> Iterator[tuple[list[str], list[int]]]:
        page = Page(html)
        if len(page.blocks) <= max_blocks:
            states = _label_block_states(page, main_text)
            yield [
                "\t".join(features) for features in extract_block_features(page)
            ], states
            _strip_semantic_markup(page)
            yield [
                "\t".join(features) for features in extract_block_features(page)
            ], states

    pages = labelled_pages.filter("main_text IS NOT NULL").select(
        sanitize_text("html").alias("html"), sanitize_text("main_text")
    )
    examples = sorted(
        flat_map(
            _sample_pages(pages, max_pages),
            build_examples,
            "blocks array<string>, states array<int>",
        ).collect()
    )
    feature_sequences = [
        [block.split("\t") for block in blocks] for blocks, _ in examples
    ]
    return fit_crf(feature_sequences, [states for _, states in examples], len(STATES))


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Add a ``text`` column with the main blocks of each page's full ``html``, one per line in document order.

    The text is empty if the page is null, empty or has no main text. Malformed HTML is parsed on a best-effort basis.
    Pages are processed independently without a shuffle, so duplicate rows get identical text. Other columns pass
    through, but an existing ``text`` column is replaced. Empty input produces empty output.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        parsed = [Page(page) for page in html.to_pylist()]
        decoded = model.decode([extract_block_features(page) for page in parsed])
        texts = (
            "\n".join(
                block.text
                for block, state in zip(page.blocks, states.tolist())
                if state == MAIN
            )
            for page, states in zip(parsed, decoded)
        )
        return pa.array(texts, pa.string())

    return apply_text_defaults(pages).withColumn(
        "text", map_texts("html", lambda: extract_batch, "string", DECODE_BATCH_BYTES)
    )


class _DomPosition(NamedTuple):
    """An element's DOM position relative to the headline.

    The path runs ``up`` levels from the headline to the lowest common ancestor, then ``down`` levels to the element.
    ``marks`` holds the features of the downward path, and ``around`` those of the shared ancestors.
    """

    up: int
    down: int
    marks: tuple[str, ...]
    around: tuple[str, ...]


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the active feature names for each block of a page."""
    if not page.blocks:
        return []
    headline_index = _find_headline_index(page)
    positions = _compute_dom_positions(page, page.blocks[headline_index].element)
    path_ids = _assign_path_ids(page)
    chars_by_parent = Counter()
    chars_by_path = Counter()
    for block in page.blocks:
        non_link_chars = len(block.text) - block.link_chars
        chars_by_parent[block.element.parent] += non_link_chars
        chars_by_path[path_ids[block.element]] += non_link_chars * (
            "furniture" not in positions[block.element].marks
        )
    max_parent_chars = max(chars_by_parent.values()) or 1
    max_path_chars = max(chars_by_path.values()) or 1
    containers = [
        name
        for name in CONTAINER_FEATURES
        if name in positions[page.blocks[headline_index].element].around
    ]
    # Track non-link characters since the headline, and how many are in an inner container that excludes this block.
    chars_since_headline = inner_container_chars = 0
    block_features = []
    prev_parent = None
    prev_up = 0
    in_comments = False
    for index, block in enumerate(page.blocks):
        text, element = block.text, block.element
        up, down, markers, shared_markers = positions[element]
        if (
            chars_since_headline
            and element.tag in HEADINGS
            and not block.link_chars
            and COMMENTS_HEADING.fullmatch(text)
        ):
            in_comments = True
        inline_boilerplate = [
            f"name={name[:5]}" for name in block.names if name in BOILERPLATE_NAMES
        ]
        if in_comments or inline_boilerplate:
            down = down + 1
            markers = tuple(dict.fromkeys(["furniture", *inline_boilerplate, *markers]))
        path_chars = 0 if "furniture" in markers else chars_by_path[path_ids[element]]
        side = (
            "ahead"
            if index < headline_index
            else "behind" if index > headline_index else "headline"
        )
        inner_container_chars = (
            chars_since_headline if up > prev_up else inner_container_chars
        )
        features = [
            side,
            f"tag={element.tag}",
            f"{side} up={min(up, 4)} down={min(down, 4)}",
            f"{side} sibling={element.parent is prev_parent}",
            f"{side} nearer={min(inner_container_chars.bit_length() // 2, 5)}",
            f"length={min(len(text).bit_length(), 10)}",
            f"links={-(-4 * block.link_chars // len(text))}",
            f"ends={'stop' if text[-1] in '.!?' else 'word' if text[-1].isalnum() else 'other'}",
            f"prose={4 * chars_by_parent[element.parent] // max_parent_chars}",
            f"{side} shaped prose={4 * path_chars // max_path_chars}",
            *(["comments"] if in_comments else []),
            *markers,
            *shared_markers,
            *(f"not {name}" for name in containers if name not in shared_markers),
        ]
        if len(text) < 256 and BOILERPLATE_CUE.search(text.lower()):
            features.append("cue")
        if index > headline_index and "furniture" not in markers:
            chars_since_headline += len(text) - block.link_chars
        block_features.append(features)
        prev_parent, prev_up = element.parent, up
    return block_features


def _assign_path_ids(page: Page) -> dict[Element, int]:
    """Assign an id to each DOM path of tags and names. Article paragraphs share one even if individually wrapped."""
    ids_by_path, ids_by_element = {}, {None: -1}
    for element in page.elements:
        ids_by_element[element] = ids_by_path.setdefault(
            (ids_by_element[element.parent], element.tag, element.names),
            len(ids_by_path),
        )
    return ids_by_element


def _is_boilerplate(element: Element) -> bool:
    return element.tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(
        element.names
    )


def _find_headline_index(page: Page) -> int:
    """Return the index of the block most likely to start the article: a heading followed by prose."""
    boilerplate_depth = {None: 0}
    in_article = {None: False}
    for element in page.elements:
        in_article[element] = in_article[element.parent] or element.tag in (
            "article",
            "main",
        )
        is_site_header = element.tag == "header" and not in_article[element]
        boilerplate_depth[element] = boilerplate_depth[element.parent] + (
            is_site_header or _is_boilerplate(element)
        )
    *other_parts, longest_part = sorted(TITLE_SEPARATOR.split(page.title), key=len)
    prose_score, candidates = 0.0, []
    for index in reversed(range(len(page.blocks))):
        block = page.blocks[index]
        element = block.element
        non_link_chars = len(block.text) - block.link_chars
        prose_score = (
            non_link_chars / (1 + 9 * boilerplate_depth[element]) + prose_score / 2
        )
        in_title = len(block.text) > 3 and block.text[:40] in page.title[:400]
        # The longest part of the title is usually the headline, so a matching heading counts even if it is a link.
        is_title_heading = (
            bool(other_parts) and element.tag in HEADINGS and block.text == longest_part
        )
        heading_score = (
            in_title
            + is_title_heading
            + (element.tag == "h1")
            + 2 * (element.tag in HEADINGS)
        )
        heading_score *= is_title_heading or 2 * non_link_chars > len(block.text)
        candidates.append(
            (
                heading_score
                + in_article[element]
                - 2 * boilerplate_depth[element]
                + min(prose_score / 80, 0.9),
                prose_score,
                index,
            )
        )
    return max(candidates)[2]


def _compute_dom_positions(
    page: Page, headline: Element
) -> dict[Element, _DomPosition]:
    """Compute each element's position relative to the headline.

    The headline's ancestors get separate features, so a wrapper named "has-sidebar" is not mistaken for a sidebar.
    """
    ancestor_levels = {}
    while headline:
        ancestor_levels[headline], headline = len(ancestor_levels), headline.parent
    positions = {None: _DomPosition(0, 0, (), ())}
    for element in page.elements:
        up, down, markers, shared_markers = positions[element.parent]
        if element in ancestor_levels:
            element_markers = [f"around={element.tag}"] * (
                element.tag not in ("html", "body", "div")
            )
            positions[element] = _DomPosition(
                ancestor_levels[element],
                0,
                (),
                tuple(dict.fromkeys([*shared_markers, *element_markers])),
            )
        else:
            is_unrelated = element.tag == "article" or (
                element.tag == "header"
                and not {*CONTAINER_FEATURES} & {*shared_markers}
            )
            element_markers = ["furniture"] * (
                "furniture" in markers or is_unrelated or _is_boilerplate(element)
            ) + [f"in={element.tag}"]
            markers = dict.fromkeys(
                [
                    *element_markers,
                    *(f"name={name[:5]}" for name in element.names),
                    *markers,
                ]
            )
            positions[element] = _DomPosition(
                up, down + 1, tuple(markers)[:MAX_ANCESTOR_MARKERS], shared_markers
            )
    return positions


def _extract_text_by_markup(page: Page) -> str:
    """Return the non-boilerplate text of the ``article`` element containing the headline, falling back to ``main``."""
    block_features = extract_block_features(page)
    for container in CONTAINER_FEATURES:
        keep_mask = [
            container in features and "furniture" not in features
            for features in block_features
        ]
        if any(keep_mask):
            return "\n".join(
                block.text for block, keep in zip(page.blocks, keep_mask) if keep
            )
    return ""


def _strip_semantic_markup(page: Page) -> None:
    for element in page.elements:
        element.names = ()
        if element.tag in (
            "article",
            "aside",
            "footer",
            "header",
            "main",
            "nav",
            "section",
        ):
            element.tag = "div"


def _label_block_states(page: Page, main_text: str) -> list[int]:
    target_lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matches = SequenceMatcher(
        None, [block.text for block in page.blocks], target_lines, False
    ).get_matching_blocks()
    main_indices = {
        index for match in matches for index in range(match.a, match.a + match.size)
    }
    first = min(main_indices, default=0)
    last = max(main_indices, default=-1)
    return [
        (
            MAIN
            if index in main_indices
            else AHEAD if index < first else BEHIND if index > last else INTERRUPTION
        )
        for index in range(len(page.blocks))
    ]


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages by hash, so the content of unsampled pages is never shuffled."""
    hashed_df = apply_text_defaults(pages).withColumn("hash", F.xxhash64("html"))
    sampled_hashes_df = (
        hashed_df.select("hash").distinct().orderBy("hash").limit(max_pages)
    )
    return repartition_fixed(
        hashed_df.join(F.broadcast(sampled_hashes_df), "hash").dropDuplicates(["hash"]),
        "hash",
    ).drop("hash")
