"""A chat template that delimits turns, escapes delimiters in text, and parses losslessly."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    Delimiters and `reserved` tokenizer strings in a role or text are escaped by inserting a
    backslash after their first character. Literal backslashes are doubled. This prevents message
    content from ending its turn early or injecting another turn.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self.controls
        forbidden = {"\\", *(control[:1] for control in controls)}
        for control in controls:
            if len(control) < 2 or control[0] == "\\" or forbidden & set(control[1:]):
                raise ValueError(
                    f"{control!r} is too short, or could overlap a control string"
                )
            if sum(other.startswith(control) for other in controls) > 1:
                raise ValueError(f"{control!r} is the start of another control string")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes, treating null as an empty string."""
        pattern = "|".join(map(re.escape, ("\\", *self.controls)))
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), f"(?s)(?={pattern}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        """Return the header that precedes a turn's text."""
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""

        def extract(opening: str, closing: str) -> Column:
            pattern = f"(?s){re.escape(opening)}(.*?){re.escape(closing)}"
            return F.transform(
                F.regexp_extract_all(formatted, F.lit(pattern), 1), self.unescape
            )

        roles = extract(self.turn_start, self.role_end)
        texts = extract(self.role_end, self.turn_end)
        return F.arrays_zip(roles.alias("role"), texts.alias("text"))

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of the loss spans, concatenated without a separator."""

        def concat_spans(utf32: Column) -> Column:
            def extract_span(span: Column) -> Column:
                part = F.substring(utf32, 4 * span["start"] + 1, 4 * span["length"])
                # The decoder strips a leading BOM, so prepend one to preserve any in the text.
                return self.unescape(
                    F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")
                )

            return F.array_join(F.transform(spans, extract_span), "")

        # UTF-32 is fixed-width. UTF-8 would need a scan from the start of the text for each span.
        return F.transform(F.array(F.encode(formatted, "UTF-32")), concat_spans)[0]
