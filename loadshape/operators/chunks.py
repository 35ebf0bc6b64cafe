"""Model parameters in pieces of bounded size, so that any number of models can be scored."""

from __future__ import annotations

from collections.abc import Callable, Mapping


def in_chunks(models: Mapping, size: Callable, most: int) -> list[dict]:
    """Cut {id: model} into chunks whose sizes add up to ``most`` at most; a larger model is alone in its chunk."""
    chunks, room = [{}], most
    for key, model in models.items():
        need = size(model)
        if need > room and chunks[-1]:
            chunks.append({})
            room = most
        chunks[-1][key] = model
        room -= need
    return chunks
