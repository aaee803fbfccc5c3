"""A stand-in HTTP transport for tests: records requests in a folder instead of sending."""

import json
import os
import uuid


class RecordingTransport:
    """Writes each request as a JSON line; fails the first ``fail_first`` tries of each body."""

    def __init__(self, folder, fail_first=0, status_on_fail=503):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.fail_first = fail_first
        self.status_on_fail = status_on_fail
        self.tries = {}

    def post(self, body, headers):
        n = self.tries.get(body, 0)
        self.tries[body] = n + 1
        if n < self.fail_first:
            return self.status_on_fail
        with open(self.path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps({"body": body, "headers": headers}) + "\n")
        return 200

    def close(self):
        pass
