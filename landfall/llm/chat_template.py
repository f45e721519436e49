"""Chat template: typed content parts, a visitor that renders them and a parser for its output.

A turn is ``<turn role=NAME>``, a newline, its content, ``</turn>`` and a newline. An attachment is
rendered as a placeholder such as ``<image tokens=256/>``. Text containing the start of one of these
tags is escaped by inserting a backslash after the ``<``; it is otherwise unchanged.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import singledispatchmethod
from typing import NamedTuple
from urllib.parse import quote, unquote

_TAG_NAME = r"\\*+(?:/?turn|image|audio|document)"
_TO_ESCAPE = re.compile(rf"<(?={_TAG_NAME})")
_ESCAPED = re.compile(rf"<\\(?={_TAG_NAME})")
_TURN = re.compile(r"<turn role=([^>]*)>\n(.*?)</turn>\n", re.DOTALL)


@dataclass(frozen=True)
class Text:
    """A text part. NULL is treated as an empty string."""

    text: str | None


@dataclass(frozen=True)
class Image:
    """An image part, with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None


@dataclass(frozen=True)
class Audio:
    """An audio part, with its duration in seconds."""

    uri: str | None
    seconds: float | None


@dataclass(frozen=True)
class Document:
    """A document part, with its page count."""

    uri: str | None
    pages: int | None


Part = Text | Image | Audio | Document
_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def read_part(values: dict) -> Part:
    """Convert a struct to a part. An unknown ``type`` is a document if it has a URI, else text."""
    part_class = _PART_TYPES.get(
        values.get("type"), Document if values.get("uri") else Text
    )
    return part_class(*(values.get(field.name) for field in fields(part_class)))


@dataclass(frozen=True)
class MediaCosts:
    """Parameters for computing how many tokens a model's encoders produce for an attachment."""

    patch_pixels: int = 28
    most_image_tokens: int = 4096
    tokens_per_second: int = 25
    tokens_per_page: int = 256


class Attachment(NamedTuple):
    """A media reference, with its expanded token count and the span of its placeholder."""

    type: str
    uri: str | None
    tokens: int
    start: int
    end: int


def _positive_or_one(value: float | None) -> float:
    """Return an attachment's size value, defaulting to 1 if it is missing or out of range."""
    return value if value is not None and 0 < value < 2**31 else 1


def escape(text: str) -> str:
    """Escape any template tags in the text."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Restore text escaped by ``escape``."""
    return _ESCAPED.sub("<", text)


class TurnWriter:
    """A visitor that renders one turn's parts in order.

    Exposes the ``formatted`` turn along with its ``text_spans`` and ``attachments``.
    """

    def __init__(self, role: str, parts: Iterable[Part], costs: MediaCosts) -> None:
        self.formatted = f"<turn role={quote(role, safe='')}>\n"
        self.text_spans: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []
        self._costs = costs
        self._unwritten: list[str] = []
        for part in parts:
            self._visit(part)
        self._write_text()
        self._write("</turn>\n")

    @singledispatchmethod
    def _visit(self, part: Part) -> None:
        raise TypeError(f"Not a content part: {part!r}")

    @_visit.register
    def _visit_text(self, part: Text) -> None:
        self._unwritten.append(part.text or "")

    @_visit.register
    def _visit_image(self, part: Image) -> None:
        sides = (
            _positive_or_one(side) / self._costs.patch_pixels
            for side in (part.width, part.height)
        )
        patches = math.prod(map(math.ceil, sides))
        self._attach("image", part.uri, min(patches, self._costs.most_image_tokens))

    @_visit.register
    def _visit_audio(self, part: Audio) -> None:
        tokens = math.ceil(
            _positive_or_one(part.seconds) * self._costs.tokens_per_second
        )
        self._attach("audio", part.uri, tokens)

    @_visit.register
    def _visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _positive_or_one(part.pages) * self._costs.tokens_per_page,
        )

    def _attach(self, media_type: str, uri: str | None, tokens: int) -> None:
        self._write_text()
        span = self._write(f"<{media_type} tokens={tokens}/>")
        self.attachments.append(Attachment(media_type, uri, tokens, *span))

    def _write_text(self) -> None:
        """Flush buffered text parts, escaping them together since a tag could span several."""
        if text := "".join(self._unwritten):
            self.text_spans.append(self._write(escape(text)))
        self._unwritten.clear()

    def _write(self, content: str) -> tuple[int, int]:
        start = len(self.formatted)
        self.formatted += content
        return start, len(self.formatted)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in formatted text."""
    offset = 0
    while offset < len(formatted):
        turn_match = _TURN.match(formatted, offset)
        if turn_match is None:
            raise ValueError(f"No turn starts at character {offset}")
        yield unquote(turn_match[1]), unescape(turn_match[2])
        offset = turn_match.end()
