"""Load rule sets from JSON configuration.

A rule set is a JSON list. Each entry has a `name`, a `kind` from `CHECK_TYPES`, the parameters for
that check type, and an optional `label` and `when` predicate. See `underwriting.json` for examples.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from schedule_audit.rules import checks
from schedule_audit.rules.checks import Rule

CHECK_TYPES = {
    "required": checks.Required,
    "in_range": checks.InRange,
    "one_of": checks.OneOf,
    "matches": checks.Matches,
    "contains_any": checks.ContainsAny,
    "avoids": checks.NotMatches,
    "fails_when": checks.FailsWhen,
    "unique": checks.Unique,
}

UNDERWRITING_RULES_FILE = files(__package__) / "underwriting.json"


def load_rules(
    path: Path | Traversable, after: Sequence[Rule] = ()
) -> tuple[Rule, ...]:
    """Load a rule set from a JSON file. See `parse_rules` for details."""
    return parse_rules(json.loads(path.read_text(encoding="utf-8")), after)


def parse_rules(
    entries: Iterable[Mapping[str, Any]], after: Sequence[Rule] = ()
) -> tuple[Rule, ...]:
    """Return the rules in `after` followed by one rule per entry, continuing their numbering."""
    start_number = max((rule.number for rule in after), default=0) + 1
    return *after, *(
        _parse_rule(number, entry) for number, entry in enumerate(entries, start_number)
    )


def _parse_rule(number: int, entry: Mapping[str, Any]) -> Rule:
    params = dict(entry)
    name = params.pop("name", None)
    check_type = params.pop("kind", None)
    if not name or check_type not in CHECK_TYPES:
        raise ValueError(
            f"rule {number} needs a name and one of the kinds {', '.join(CHECK_TYPES)}"
        )
    label = params.pop("label", name)
    when = params.pop("when", None)
    for key in params.keys() & {"columns", "values", "phrases"}:
        if isinstance(params[key], str) or not params[key]:
            raise ValueError(
                f"rule {name!r}: {key} must be a list with at least one entry"
            )
    try:
        return Rule(number, name, label, CHECK_TYPES[check_type](**params), when)
    except (TypeError, ValueError) as error:
        raise ValueError(f"rule {name!r}: {error}") from error
