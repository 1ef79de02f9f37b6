"""Tests for payloads that exceed the typical JSON parser string limit of 20 million characters."""

import pytest

from auditlake.cli import discover_jobs
from auditlake.plans.inputs import SUBJECT_EMAIL
from auditlake.vocabulary import CHATS_FEED
from tests.building import NOON, activity, message, page, transcript, write_tables
from tests.comparing import rows, values

# The card number is synthetic test data.
PROMPT = "4000 0000 0000 0002 " + "x" * 21_000_000


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    def make_prompt_payload(event_id, *extra_content) -> dict:
        user_message = activity(
            event_id, NOON, role="user", content=[{"text": PROMPT}, *extra_content]
        )
        return {
            "chat": {"user": {"email_address": SUBJECT_EMAIL}},
            "message": user_message,
        }

    message_with_file = activity(
        "m", NOON, files=[{"id": "big", "filename": "big.bin"}]
    )
    return write_tables(
        tmp_path_factory.mktemp("large"),
        bus_messages=[
            message(1, CHATS_FEED, NOON, make_prompt_payload("plain")),
            message(
                2,
                CHATS_FEED,
                NOON,
                make_prompt_payload(1.5, "a block of the wrong type"),
            ),
        ],
        api_pages=[page(1, CHATS_FEED, NOON, [{"id": "chat"}])],
        chat_transcripts=[transcript(1, "chat", NOON, [message_with_file])],
        chat_files=[("big", bytes(16_200_000))],
    )


@pytest.mark.parametrize(
    "name",
    [
        "dlp_card_numbers",
        "redact_content",
        "user_conversations",
        "flatten_message_table",
    ],
)
def test_job_output_includes_oversized_prompts(spark, tables, name):
    assert values(discover_jobs()[name](spark, tables), "event_id") == ["1.5", "plain"]
