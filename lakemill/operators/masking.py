"""Column masking policies, bound to columns directly or through tags.

Masking is a projection, so it needs no shuffle and also supports streaming DataFrames. It only protects data
exposed through that projection, so readers must not have access to the underlying unmasked files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class PolicyError(ValueError):
    """Raised when a change to the masking rules is invalid."""


@dataclass(frozen=True)
class Viewer:
    """The role and time of day that a policy is evaluated against."""

    role: str
    at: time = time(0)


@dataclass(frozen=True)
class Policy:
    """A named masking policy for one data type, such as ``string``, ``date`` or ``decimal``.

    ``body`` takes the viewer, the column and any extra columns specified at bind time, and returns the masked
    value. It always receives the original values, never the output of another policy on the same table.
    """

    name: str
    data_type: str
    body: Callable[..., Column]


@dataclass(frozen=True)
class MaskingRules:
    """Immutable masking rules for a table or view. Every update returns a new instance."""

    schema: StructType
    direct: Mapping[str, Policy] = field(default_factory=dict)
    arguments: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    tags: Mapping[str, frozenset[str]] = field(default_factory=dict)
    tag_policies: Mapping[str, Policy] = field(default_factory=dict)

    def __post_init__(self) -> None:
        referenced = {
            *self.direct,
            *self.tags,
            *(column for using in self.arguments.values() for column in using),
        }
        if unknown := referenced - set(self.schema.names):
            raise PolicyError(f"There is no column {', '.join(sorted(unknown))}")
        for column in self.schema:
            inherited = self._tag_policies_of(column.name)
            if len(inherited) > 1:
                raise PolicyError(
                    f"{column.name} would get a policy from each of two tags"
                )
            for policy in filter(None, [self.direct.get(column.name), *inherited]):
                if policy.data_type != column.dataType.typeName():
                    raise PolicyError(
                        f"{policy.name} is for {policy.data_type} and does not fit {column.name}"
                    )

    def bind(
        self, column: str, policy: Policy, using: Sequence[str] = ()
    ) -> MaskingRules:
        """Bind a policy to a column that has no direct policy. It takes precedence over a tag-based policy."""
        if column in self.direct:
            raise PolicyError(
                f"{column} already has the policy {self.direct[column].name}; unbind it first"
            )
        return replace(
            self,
            direct={**self.direct, column: policy},
            arguments={**self.arguments, column: (*using,)},
        )

    def unbind(self, column: str) -> MaskingRules:
        """Remove the policy bound directly to a column."""
        return replace(
            self,
            direct=_without_key(self.direct, column),
            arguments=_without_key(self.arguments, column),
        )

    def replace_body(
        self, policy_name: str, body: Callable[..., Column]
    ) -> MaskingRules:
        """Replace a policy's body for every column and tag it is bound to."""
        if policy_name not in {
            policy.name
            for policy in [*self.direct.values(), *self.tag_policies.values()]
        }:
            raise PolicyError(f"The policy {policy_name} is not in use")

        def with_new_body(bindings: Mapping[str, Policy]) -> dict[str, Policy]:
            return {
                key: replace(old, body=body) if old.name == policy_name else old
                for key, old in bindings.items()
            }

        return replace(
            self,
            direct=with_new_body(self.direct),
            tag_policies=with_new_body(self.tag_policies),
        )

    def tag(self, tag: str, *columns: str) -> MaskingRules:
        """Add a tag to the given columns. It has no effect until a policy is bound to the tag."""
        updated_tags = {
            column: self.tags.get(column, frozenset()) | {tag} for column in columns
        }
        return replace(self, tags={**self.tags, **updated_tags})

    def bind_tag(self, tag: str, policy: Policy) -> MaskingRules:
        """Bind a policy to a tag. It applies to every column with that tag, including columns tagged later."""
        if tag in self.tag_policies:
            raise PolicyError(
                f"The tag {tag} already has the policy {self.tag_policies[tag].name}"
            )
        return replace(self, tag_policies={**self.tag_policies, tag: policy})

    def unbind_tag(self, tag: str) -> MaskingRules:
        """Remove the policy bound to a tag."""
        return replace(self, tag_policies=_without_key(self.tag_policies, tag))

    def masks(self, viewer: Viewer) -> dict[str, Column]:
        """Return the viewer's masking expression for each column with a policy, preserving column types."""
        masks = {}
        for column in self.schema:
            policy = self.direct.get(column.name) or next(
                iter(self._tag_policies_of(column.name)), None
            )
            if policy:
                inputs = map(F.col, (column.name, *self.arguments.get(column.name, ())))
                masks[column.name] = policy.body(viewer, *inputs).cast(column.dataType)
        return masks

    def apply(self, rows: DataFrame, viewer: Viewer) -> DataFrame:
        """Mask ``rows`` for the given viewer."""
        return rows.withColumns(self.masks(viewer))

    def _tag_policies_of(self, column: str) -> list[Policy]:
        return [
            self.tag_policies[tag]
            for tag in sorted(self.tags.get(column, ()))
            if tag in self.tag_policies
        ]


def expand_variants(
    rows: DataFrame, variants: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Emit each row once per variant in a single scan, for example to compare masking across viewers.

    A variant overrides or adds columns. Columns it omits keep their original value.
    """
    variant_cols = list(
        dict.fromkeys(column for variant in variants for column in variant)
    )
    structs = [
        F.struct(*(variant.get(name, F.col(name)).alias(name) for name in variant_cols))
        for variant in variants
    ]
    return rows.select(
        *(column for column in rows.columns if column not in variant_cols),
        F.inline(F.array(*structs)),
    )


def _without_key(mapping: Mapping, key: str) -> dict:
    return {k: v for k, v in mapping.items() if k != key}
