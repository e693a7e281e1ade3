"""Clients for models served through the common `/embeddings` and `/chat/completions` JSON API.

The API key is read on the executor from the environment variable named by `key_variable`, so
it is never serialized with a job or exposed in a query plan.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass

from econlake.functions.vectors import DIMENSIONS
from econlake.models.text import Prompt
from econlake.sources.http import Transport, is_transient_error, send


@dataclass(frozen=True)
class Endpoint:
    """Connection settings for a hosted model API."""

    base_url: str
    key_variable: str | None = None
    transport: Transport = send

    def post(self, path: str, payload: dict) -> dict:
        """Send a JSON request and return the parsed JSON response."""
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        status, body = self.transport(
            self.base_url.rstrip("/") + path, json.dumps(payload).encode(), headers
        )
        if is_transient_error(status):
            raise ConnectionError(f"the model is unavailable (status {status})")
        if status != 200:
            raise ValueError(f"the model refused the request (status {status})")
        return json.loads(body)


@dataclass(frozen=True)
class HostedEmbedder:
    """A hosted embedding model. `mode_field` names the request field for document or query mode, if the API has one."""

    endpoint: Endpoint
    name: str
    dimensions: int = DIMENSIONS
    mode_field: str | None = None

    def embed(self, texts: Sequence[str], mode: str) -> list[list[float]]:
        payload = {
            "model": self.name,
            "input": list(texts),
            "dimensions": self.dimensions,
        }
        response = self.endpoint.post(
            "/embeddings",
            payload | ({self.mode_field: mode} if self.mode_field else {}),
        )
        return [
            item["embedding"]
            for item in sorted(response["data"], key=lambda item: item["index"])
        ]


@dataclass(frozen=True)
class HostedTextModel:
    """A hosted chat model."""

    endpoint: Endpoint
    name: str

    def complete(self, prompt: Prompt) -> str:
        citation_hint = f" You may cite: {prompt.markers()}" if prompt.citable else ""
        messages = [
            {"role": "system", "content": prompt.instructions + citation_hint},
            {"role": "user", "content": prompt.text},
        ]
        response = self.endpoint.post(
            "/chat/completions", {"model": self.name, "messages": messages}
        )
        return response["choices"][0]["message"]["content"]
