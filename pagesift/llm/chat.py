"""Reconstruct conversations from an event log and format them for training, without Python UDFs.

An event has ``conv_id``, the ``turn`` and ``message_id`` of its message, a sequence number ``seq``, a
``kind``, and an optional ``role`` and ``text``. Events apply in ``seq`` order: ``start``, ``edit`` and
``regenerate`` set the message's text, ``delta`` appends to it, and ``delete`` removes the message until it
is set again.

The log is shuffled once, by conversation and *segment* (a range of turns). A typical conversation fits in
one segment, while very long ones are split across multiple tasks and rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    desc,
    expr,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from pagesift.operators.joins import lookup_join
from pagesift.workspace import checkpoint

_SEGMENT_KEYS = ["conv_id", "segment"]
_MESSAGE_KEYS = [*_SEGMENT_KEYS, "turn", "message_id"]
_RESET_EVENT_TYPES = ("start", "edit", "regenerate", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``begin``, the role, ``separator``, the text and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character
    of each control string, so control strings appear only as delimiters. This requires that no control
    string contains a backslash or is a prefix of another, and that their first characters occur at no other
    position in any of them.
    """

    begin: str = "<turn>"
    separator: str = "<text>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        suffixes = [control[1:] for control in self.controls]
        n_prefixes = sum(
            control.startswith(prefix)
            for control in self.controls
            for prefix in self.controls
        )
        if (
            not all(suffixes)
            or "\\" in "".join(self.controls)
            or first_chars & set("".join(suffixes))
            or n_prefixes > 3
        ):
            raise ValueError(
                f"These control strings cannot be escaped reversibly: {self.controls}"
            )

    @property
    def controls(self) -> tuple[str, str, str]:
        """The control strings that delimit a turn."""
        return self.begin, self.separator, self.end

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        text = replace(text, lit("\\"), lit("\\\\"))
        for control in self.controls:
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role, text`` structs."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                substring_index(turn, self.separator, 1), lit(len(self.begin) + 1)
            )
            text = substring_index(turn, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.end}\E"), ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract, unescape and concatenate the text covered by ``loss_spans``."""
        texts = transform(
            loss_spans,
            lambda span: self.unescape(substr(formatted, span.start + 1, span.length)),
        )
        return concat_ws("", texts)


def _segment_id(segment_turns: int) -> Column:
    return coalesce(floor(col("turn") / segment_turns), lit(2**63 - 1))


def reconstruct_messages(events: DataFrame, segment_turns: int = 256) -> DataFrame:
    """Return each message's final ``role`` and ``text``, keyed by ``conv_id, segment, turn, message_id``.

    Duplicate events are applied once. Ties on ``seq`` are broken by placing deltas last, then by kind and
    text; a null ``seq`` sorts first. The latest non-null role is used. A missing role or text becomes an
    empty string. Deltas without a start event still produce a message, null ids are treated as regular keys,
    and null turns form the last segment. Events of an unknown or null kind and extra columns are ignored.
    """
    valid_events = events.filter(
        col("kind").isin("delta", *_RESET_EVENT_TYPES)
    ).withColumn("segment", _segment_id(segment_turns))
    event_struct = expr(
        "struct(seq, kind = 'delta' AS is_delta, kind, text, role) AS event"
    )
    event_log = valid_events.select(*_MESSAGE_KEYS, event_struct).repartition(
        *_SEGMENT_KEYS
    )

    # A message's latest reset (non-delta) event supersedes the text of all earlier events.
    later_events_window = (
        Window.partitionBy(*_MESSAGE_KEYS)
        .orderBy(desc("event"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_events = event_log.withColumn(
        "counts", count_if(~col("event.is_delta")).over(later_events_window) == 0
    )
    messages = flagged_events.groupBy(*_MESSAGE_KEYS).agg(
        sort_array(collect_set(when(col("counts"), col("event")))).alias("events"),
        expr(
            "max(if(event.role IS NULL, NULL, struct(event.seq, event.role))).role AS role"
        ),
    )
    return messages.filter("events[0].kind != 'delete'").selectExpr(
        *_MESSAGE_KEYS,
        "coalesce(role, '') AS role",
        "concat_ws('', events.text) AS text",
    )


def apply_chat_template(
    messages: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Format reconstructed messages into ``n_turns, formatted, loss_spans`` per ``conv_id`` and ``segment``.

    Messages are ordered by turn, role and text. Each span gives the zero-based ``start`` and ``length``, in
    code points, of a trained role's text. Conversations with no remaining messages produce no rows.
    """
    template = template or ChatTemplate()
    header = concat(
        lit(template.begin), template.escape(col("role")), lit(template.separator)
    )
    turns = messages.withColumns({"head": header, "body": template.escape(col("text"))})
    turns = turns.withColumn(
        "n_chars", length("head") + length("body") + len(template.end)
    )
    cumulative_window = (
        Window.partitionBy(*_SEGMENT_KEYS)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_offsets = turns.withColumn(
        "start",
        F.sum("n_chars").over(cumulative_window) - col("n_chars") + length("head"),
    )
    turn_struct = struct(
        col("start").cast("int").alias("start"),
        (length("body") + len(template.end) * template.train_on_end).alias("length"),
        col("role").isin(*template.trained_roles).alias("trained"),
        concat("head", "body", lit(template.end)).alias("rendered"),
    )
    return (
        turns_with_offsets.groupBy(*_SEGMENT_KEYS)
        .agg(sort_array(collect_list(turn_struct)).alias("parts"))
        .selectExpr(
            *_SEGMENT_KEYS,
            "CAST(size(parts) AS BIGINT) AS n_turns",
            "concat_ws('', parts.rendered) AS formatted",
            "transform(filter(parts, part -> part.trained), part -> struct(part.start, part.length)) AS loss_spans",
        )
    )


def format_conversations(
    events: DataFrame, template: ChatTemplate | None = None, segment_turns: int = 256
) -> DataFrame:
    """Run ``reconstruct_messages`` and ``apply_chat_template`` in one shuffle.

    ``whole`` flags conversations that fit entirely in segment 0.
    """
    overflow_ids = (
        events.filter(_segment_id(segment_turns) != 0)
        .select("conv_id", lit(True).alias("goes_on"))
        .distinct()
    )
    segments = apply_chat_template(
        reconstruct_messages(events, segment_turns), template
    )
    flagged_segments = lookup_join(
        segments, checkpoint(overflow_ids), "conv_id", "left"
    )
    return flagged_segments.select(
        *segments.columns, expr("conv_id IS NOT NULL AND goes_on IS NULL AS whole")
    )


def compute_audit_digests(
    segments: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute per-conversation digests from ``format_conversations`` output, for reconciliation with the source.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the text in the loss spans. Conversations flagged ``whole`` are hashed before the
    shuffle. Partial SHA-256 digests cannot be merged, so each multi-segment conversation is hashed in one task.
    """
    template = template or ChatTemplate()
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed_segments = segments.withColumns(
        {
            "turns": template.parse(col("formatted")),
            "trained": template.trained_text(col("formatted"), col("loss_spans")),
        }
    ).withColumn("transcript", concat_ws("", lines))
    prehash_sql = ", ".join(
        f"if(whole, sha2({column}, 256), {column}) AS {column}"
        for column in ("transcript", "trained")
    )
    conversations = parsed_segments.groupBy("conv_id", "whole").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("trained")).alias("loss_chars"),
        F.sum(length("formatted")).alias("formatted_chars"),
        expr(f"sort_array(collect_list(struct(segment, {prehash_sql}))) AS parts"),
    )
    build_digest_sql = (
        "if(whole, parts[0].{0}, sha2(concat_ws('', parts.{0}), 256))".format
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        f"{build_digest_sql('transcript')} AS turns_sha256",
        "loss_chars",
        f"{build_digest_sql('trained')} AS loss_sha256",
        "formatted_chars",
    )
