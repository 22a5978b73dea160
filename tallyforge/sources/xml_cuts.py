"""Split a large XML file into small documents that together have the same content.

A task processing a chunk from the middle of a file cannot tell whether it starts inside a comment,
a CDATA section or a nested element, so it records the chunk's state transition for each possible
start context. Applying these compact transitions in file order resolves each chunk's actual start
state. Wrapped in the tags of its open elements, a chunk can then be parsed as a regular document.
"""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

PAGE_START = "<page"

# Opening delimiters of the constructs in which "<" is literal text; "" means none is open.
_MARKUP_OPENERS = ("", "<!--", "<![CDATA[", "<?", '<!"', "<!'")
_QUOTED_PATTERN = r"""(?:"[^"]*+"|'[^']*+')"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?-->|!\[CDATA\[.*?\]\]>|\?.*?\?>|(?P<unfinished>!--|!\[CDATA\[|\?).*+"
    rf"""|!(?:[^"'>\[]++|{_QUOTED_PATTERN})*+(?:(?P<quote>["']).*+)?"""
    r"|/(?P<end>[^ \t\r\n>]*+)"
    rf"""|(?P<start>[^ \t\r\n/>]*+)(?:[^"'/>]++|{_QUOTED_PATTERN})*+(?P<empty>/)?)""",
    re.DOTALL,
)


class Place(NamedTuple):
    """Parser state at a file position: the enclosing construct, if any, and the open elements.

    ``closed`` counts end tags whose start tags were not seen.
    """

    opener: str = ""
    elements: tuple[str, ...] = ()
    closed: int = 0

    def after(self, text: str) -> "Place":
        """Return the state reached by scanning ``text`` from this state."""
        opener = ""
        elements = list(self.elements)
        closed = self.closed
        for markup in _MARKUP_PATTERN.finditer(self.opener + text):
            match markup.lastgroup:
                case "start":
                    elements.append(markup["start"])
                case "end" if elements:
                    elements.pop()
                case "end":
                    closed += 1
                case "unfinished":
                    opener = f"<{markup['unfinished']}"
                case "quote":
                    opener = f"<!{markup['quote']}"
        return Place(opener, tuple(elements), closed)

    @property
    def allows_cut(self) -> bool:
        """Whether this is a split point: between elements, in the root and outside any article."""
        return (
            not self.opener and bool(self.elements) and self.elements[1:2] != ("page",)
        )


def _extract_prolog(text: str) -> str | None:
    """Return the text before the root element, or None if no root start tag is found."""
    root = next(
        (
            markup
            for markup in _MARKUP_PATTERN.finditer(text)
            if markup["start"] is not None
        ),
        None,
    )
    return root and text[: root.start()]


def build_chunks(
    segments: Iterable[str], is_file_start: bool, chunk_size: int
) -> Iterator[dict]:
    """Concatenate ``PAGE_START``-delimited segments into chunks of about ``chunk_size`` characters.

    Each chunk includes its state transitions and, at the start of a file, the prolog.
    """

    def build_record(text: str) -> dict:
        transitions = {opener: Place(opener).after(text) for opener in _MARKUP_OPENERS}
        prolog = _extract_prolog(text) if is_file_start else None
        return {
            "text": text,
            "effects": json.dumps(transitions),
            "prolog": prolog or "",
        }

    # A leading empty segment restores the delimiter that the reader stripped.
    buffer = [] if is_file_start else [""]
    length = 0
    for segment in segments:
        if length > chunk_size and (
            not is_file_start or _extract_prolog(PAGE_START.join(buffer)) is not None
        ):
            yield build_record(PAGE_START.join(buffer))
            buffer, length, is_file_start = [""], 0, False
        buffer.append(segment)
        length += len(segment) + len(PAGE_START)
    yield build_record(PAGE_START.join(buffer))


def resolve_start_states(transitions: Iterable[str]) -> list[str] | None:
    """Return each chunk's start state as JSON, or None if the file lacks a single root element."""
    state, start_states = Place(), []
    for by_opener in map(json.loads, transitions):
        if start_states and state == Place():
            return None
        start_states.append(json.dumps(state))
        opener, opened, closed = by_opener[state.opener]
        if closed > len(state.elements):
            return None
        state = Place(
            opener, (*state.elements[: len(state.elements) - closed], *opened)
        )
    return start_states if state == Place() else None


def split_chunk(
    text: str, start_state: str, prolog: str
) -> Iterator[tuple[str, bool, bool]]:
    """Split a chunk into up to three fragments, as (text, opens document, closes document) tuples.

    A chunk that starts and ends at valid split points is one complete document. Otherwise, the text
    before its first split point and after its last must be reassembled with the adjacent chunks.
    """
    opener, elements, _ = json.loads(start_state)
    state = Place(opener, tuple(elements))
    split_points = {0: state} if state == Place() else {}
    offset = 0
    for end in [*(tag.start() for tag in re.finditer(PAGE_START, text)), len(text)]:
        state, offset = state.after(text[offset:end]), end
        if state.allows_cut or (end == len(text) and state == Place()):
            split_points[end] = state
    for begin, end in pairwise(
        sorted(
            {0, min(split_points, default=0), max(split_points, default=0), len(text)}
        )
    ):
        open_at_start, open_at_end = (
            split_points.get(pos, Place()).elements for pos in (begin, end)
        )
        prefix = (
            prolog + "".join(f"<{name}>" for name in open_at_start)
            if open_at_start
            else ""
        )
        suffix = "".join(f"</{name}>" for name in reversed(open_at_end))
        yield prefix + text[
            begin:end
        ] + suffix, begin in split_points, end in split_points
