"""Text models that answer questions from a provided context."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

SYSTEM_PROMPT = (
    "You answer questions about economic indicators. Rely on nothing but the context that comes with "
    "the question, and say so plainly when it does not hold the answer. After each statement, name the "
    "indicator it rests on as [IND:code], spelling the code as the context does. Reply in brief Markdown."
)
REPORT_SYSTEM_PROMPT = (
    "You answer questions about economies from figures and report passages. Rely on nothing but the context "
    "that comes with the question, and say so plainly when it does not hold the answer. After each statement, "
    "cite the figure it rests on as [IND:code:country:year], or the report as [DOC:id], just as the context "
    "marks them. Reply in brief Markdown."
)


@dataclass(frozen=True)
class Prompt:
    """Model input: the system instructions, the context and question, and the allowed citations."""

    instructions: str
    text: str
    citable: Sequence[str]

    def markers(self) -> str:
        """Format the allowed citations as space-separated markers, such as `[IND:code]`."""
        return " ".join(f"[{marker}]" for marker in self.citable)


class TextModel(Protocol):
    """A picklable text model."""

    def complete(self, prompt: Prompt) -> str:
        """Return the model's answer. Raise ConnectionError or TimeoutError for retryable failures."""


@dataclass(frozen=True)
class CitationStubModel:
    """An offline stub that lists every allowed citation, in order, instead of answering the question."""

    def complete(self, prompt: Prompt) -> str:
        if not prompt.citable:
            return "The warehouse holds no data on this question."
        return f"The warehouse holds this on the question: {prompt.markers()}"
