"""Typed parts of a chat turn, a visitor that flattens them into text, and a parser for the formatted text.

A turn is serialized as ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline.
Every control string begins with ``<|``, which is escaped in roles and text, so content cannot
inject a turn or a placeholder.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CONTROL_STRING = re.compile(r"<\|\w+\|>")

_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape control strings in ``text`` using character references. Only ``<|`` and ``&#`` are changed."""
    return text.replace("&#", "&#38;#").replace("<|", "<&#124;")


def escape_role(role: str) -> str:
    """Apply ``escape`` and also escape newlines, so the role stays on one line."""
    return escape(role).replace("\n", "&#10;")


def unescape(text: str) -> str:
    """Reverse ``escape`` and ``escape_role``."""
    return text.replace("&#124;", "|").replace("&#10;", "\n").replace("&#38;", "&")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the role and text of each turn in a formatted conversation. Placeholders stay in the text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class PartVisitor(Protocol):
    def visit_text(self, part: Text) -> None: ...
    def visit_image(self, part: Image) -> None: ...
    def visit_audio(self, part: Audio) -> None: ...
    def visit_document(self, part: Document) -> None: ...


class Text(NamedTuple):
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    """A document attachment with its page count and optional extracted ``text``."""

    uri: str | None
    pages: int | None
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


def parse_part(fields: dict) -> Text | Image | Audio | Document:
    """Build a part from ``fields``. A missing or unknown ``type`` defaults to document if there is a URI, else text."""
    part_classes = {"text": Text, "image": Image, "audio": Audio, "document": Document}
    part_class = part_classes.get(
        fields.get("type"), Document if fields.get("uri") else Text
    )
    return part_class(*map(fields.get, part_class._fields))


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Settings for counting an attachment's tokens. Missing or non-positive sizes fall back to their defaults."""

    patch_pixels: int = 28
    default_image_pixels: int = 448
    tokens_per_second: int = 25
    default_seconds: float = 30
    tokens_per_page: int = 256


class Attachment(NamedTuple):
    """Metadata for the placeholder at ``position``, including the number of tokens it expands to."""

    kind: str
    uri: str | None
    position: int
    n_tokens: int


@dataclass
class PartFlattener:
    """A visitor that writes escaped text, and a placeholder such as ``<|image|>`` for each attachment."""

    expansion: AttachmentTokenConfig
    attachments: list[Attachment] = field(default_factory=list)
    text_spans: list[tuple[int, int]] = field(default_factory=list)
    _written: list[str] = field(default_factory=list)
    _waiting: list[str] = field(default_factory=list)
    _length: int = 0

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a control string can span two parts.
        self._waiting.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        dims = (
            _size_or_default(dim, self.expansion.default_image_pixels)
            for dim in (part.width, part.height)
        )
        self._attach(
            "image",
            part.uri,
            math.prod(math.ceil(dim / self.expansion.patch_pixels) for dim in dims),
        )

    def visit_audio(self, part: Audio) -> None:
        seconds = _size_or_default(part.seconds, self.expansion.default_seconds)
        self._attach(
            "audio", part.uri, math.ceil(seconds * self.expansion.tokens_per_second)
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            math.ceil(_size_or_default(part.pages, 1) * self.expansion.tokens_per_page),
        )
        self._waiting.append(part.text or "")

    def write(self, markup: str) -> int:
        """Flush the buffered text, append ``markup``, and return the markup's start offset."""
        if text := escape("".join(self._waiting)):
            self.text_spans.append((self._length, self._length + len(text)))
        self._waiting.clear()
        self._written += [text, markup]
        self._length += len(text) + len(markup)
        return self._length - len(markup)

    def result(self) -> str:
        return "".join(self._written)

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self.attachments.append(
            Attachment(kind, uri, self.write(f"<|{kind}|>"), n_tokens)
        )


def _size_or_default(size: float | None, default: float) -> float:
    return size if size is not None and 0 < size < math.inf else default
