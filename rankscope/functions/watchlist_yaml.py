"""Parsing one watchlist document (YAML) into plain Python values.

A watchlist document looks like::

    stores:
      - domain: "sc-domain:shop.example"
        country: svk
        keywords:
          - keyword: "drevená polica"
            volume: 1300

A document is loadable when its top level has a ``stores`` list of mappings,
each with ``domain`` and ``country`` strings and an optional ``keywords`` list
of mappings with a ``keyword`` string and an integer or blank ``volume``.
Unknown fields are ignored; a missing, NULL or empty ``keywords`` list is a
store without entries; a blank volume means 0. Anything else rejects the
whole document.

Plain scalars resolve as in YAML 1.2's core schema: only ``true``/``false``
are booleans, integers and floats take their plain decimal (or 0o/0x) forms,
and dates stay text, so keywords such as ``no``, ``on``, ``1:20`` or
``1_000`` are kept as written.
"""

from __future__ import annotations

import json
import re

import yaml


class _CoreLoader(yaml.SafeLoader):
    """SafeLoader resolving plain scalars by the YAML 1.2 core schema."""


_REPLACED = ("tag:yaml.org,2002:bool", "tag:yaml.org,2002:timestamp",
             "tag:yaml.org,2002:int", "tag:yaml.org,2002:float")
_CoreLoader.yaml_implicit_resolvers = {
    first: [(tag, rx) for tag, rx in resolvers if tag not in _REPLACED]
    for first, resolvers in yaml.SafeLoader.yaml_implicit_resolvers.items()
}
# YAML 1.2 core schema forms of booleans, integers and floats.
_CoreLoader.add_implicit_resolver(
    "tag:yaml.org,2002:bool",
    re.compile(r"^(?:true|True|TRUE|false|False|FALSE)$"),
    list("tTfF"))
_CoreLoader.add_implicit_resolver(
    "tag:yaml.org,2002:int",
    re.compile(r"^(?:[-+]?[0-9]+|0o[0-7]+|0x[0-9a-fA-F]+)$"),
    list("-+0123456789"))
_CoreLoader.add_implicit_resolver(
    "tag:yaml.org,2002:float",
    re.compile(r"^(?:[-+]?(?:\.[0-9]+|[0-9]+(?:\.[0-9]*)?)(?:[eE][-+]?[0-9]+)?"
               r"|[-+]?\.(?:inf|Inf|INF)|\.(?:nan|NaN|NAN))$"),
    list("-+.0123456789"))


def _core_int(loader, node):
    """Integers as YAML 1.2 reads them: decimal (leading zeros allowed), 0o, 0x."""
    text = loader.construct_scalar(node)
    return int(text, 0) if text[:2] in ("0o", "0x") else int(text)


_CoreLoader.add_constructor("tag:yaml.org,2002:int", _core_int)


class WatchlistError(ValueError):
    """The document cannot be loaded as a watchlist."""


def _volume(value) -> int:
    if value is None or value == "":
        return 0
    if isinstance(value, bool) or not isinstance(value, int):
        raise WatchlistError(f"volume is not an integer: {value!r}")
    if not -2**63 <= value < 2**63:
        raise WatchlistError("volume is out of range")
    return value


def parse_watchlist(body: str) -> list[dict]:
    """Stores of one document: ``[{domain, country, keywords: [{keyword, volume}]}]``.

    Raises ``WatchlistError`` when the document is not loadable.
    """
    try:
        doc = yaml.load(body, Loader=_CoreLoader)
    except yaml.YAMLError as exc:
        raise WatchlistError(f"invalid YAML: {str(exc).splitlines()[0]}") from exc
    except Exception as exc:  # tags and nesting that the parser cannot build values from
        raise WatchlistError(f"invalid YAML value: {type(exc).__name__}") from exc
    if not isinstance(doc, dict) or not isinstance(doc.get("stores"), list):
        raise WatchlistError("top level has no stores list")
    stores = []
    for store in doc["stores"]:
        if not isinstance(store, dict):
            raise WatchlistError("a store is not a mapping")
        domain, country = store.get("domain"), store.get("country")
        if not isinstance(domain, str) or not isinstance(country, str):
            raise WatchlistError("store domain or country is not a string")
        listed = store.get("keywords")
        if listed is None:
            listed = []
        if not isinstance(listed, list):
            raise WatchlistError("keywords is not a list")
        keywords = []
        for entry in listed:
            if not isinstance(entry, dict):
                raise WatchlistError("a keyword entry is not a mapping")
            keyword = entry.get("keyword")
            if not isinstance(keyword, str):
                raise WatchlistError("keyword is not a string")
            keywords.append({"keyword": keyword, "volume": _volume(entry.get("volume"))})
        stores.append({"domain": domain, "country": country, "keywords": keywords})
    return stores


def parse_to_json(body: str | None) -> tuple[str | None, str | None]:
    """``(stores_json, error)`` for one document; exactly one is not None."""
    if body is None:
        return None, "document body is missing"
    try:
        return json.dumps(parse_watchlist(body), ensure_ascii=False), None
    except WatchlistError as exc:
        return None, str(exc)
