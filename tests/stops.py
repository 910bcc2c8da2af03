"""Test helpers for injecting write failures and recording calls to a fake model client."""

import json
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from carestrata.operators.inference import NOTE_HEADING, HostedModel
from carestrata.sources.warehouse import Warehouse


@contextmanager
def stopped_at(table_name, skip=0):
    """Inject a failure before a write to `table_name`, after `skip` successful ones, and assert that the job raises."""
    original_write = Warehouse._write
    remaining_writes = [skip]

    def failing_write(self, name, *args):
        if name == table_name:
            remaining_writes[0] -= 1
            if remaining_writes[0] < 0:
                raise InterruptedError("stopped by the test")
        return original_write(self, name, *args)

    with patch.object(Warehouse, "_write", failing_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


class EchoModel:
    """Fake model that echoes the note text and raises `TimeoutError` when the text is `fail`."""

    def __init__(self, log_dir):
        self.folder = Path(log_dir)
        self.folder.mkdir(exist_ok=True)

    def hosted(self, **options):
        log_dir = self.folder

        def client(request, settings):
            (log_dir / uuid.uuid4().hex).write_text(
                json.dumps([request, vars(settings)])
            )
            text = request.partition(NOTE_HEADING)[2]
            if text == "fail":
                raise TimeoutError("no answer")
            return text

        return HostedModel(lambda: client, "echo", **options)

    def calls(self):
        return [json.loads(path.read_text()) for path in self.folder.iterdir()]

    def texts(self):
        return sorted(request.partition(NOTE_HEADING)[2] for request, _ in self.calls())


def _make_client_factory(client):
    """Return a client factory that is pickled by value, so workers do not need to import this module."""
    return lambda: client


# Fake client that derives an age and a risk score from the request length.
connect_by_length = _make_client_factory(
    lambda request, settings: json.dumps(
        {"Age": 1 + len(request) % 90, "risk_score": len(request) % 7 / 7}
    )
)
