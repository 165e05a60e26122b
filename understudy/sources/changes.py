"""Crash-recoverable transactions across multiple tables in a folder.

New tables are written under ``_staging``, which readers ignore. A commit first writes a manifest
of the renames that publish them, then applies those renames. If a job fails before writing the
manifest, nothing has changed; if it fails afterwards, the next writer completes the renames.
Replaced tables are archived under ``_retired``. Only one application may modify a folder at a time.
"""

import json
import threading
import uuid

from understudy.sources.folders import Folder

STAGING = "_staging"
PENDING = "_pending"
RETIRED = "_retired"
COMMITTED = "_committed"

_rename_lock = threading.Lock()


class FolderTransaction:
    """A set of additions to and removals from a folder that are committed together."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._id = uuid.uuid4().hex
        self._retired: list[str] = []
        self._published: dict[str, str] = {}

    def staging_path(self, name: str) -> str:
        """Return the path to write a table to before it is published."""
        return self._folder.path(f"{STAGING}/{self._id}/{name}")

    def publish(self, staged_name: str, target: str | None = None) -> None:
        """Mark a staged file or table to create or replace ``target`` (default: the same name)."""
        target = target or staged_name
        if self._folder.exists(target):
            self.retire(target)
        self._published[staged_name] = target

    def publish_parts(self, staged_name: str, target_table: str) -> None:
        """Append a staged table's part files to ``target_table`` on commit."""
        for entry in self._folder.entries(f"{STAGING}/{self._id}/{staged_name}"):
            if not entry.is_hidden:
                self.publish(
                    f"{staged_name}/{entry.name}", f"{target_table}/{entry.name}"
                )

    def publish_text(self, name: str, text: str) -> None:
        """Create or replace a small text file on commit."""
        self._folder.write_text(f"{STAGING}/{self._id}/{name}", text)
        self.publish(name)

    def retire(self, name: str) -> None:
        """Archive a file or table on commit, hiding it from readers."""
        self._retired.append(name)

    def commit(self) -> None:
        manifest = {
            "id": self._id,
            "retired": self._retired,
            "published": self._published,
        }
        staged_manifest_path = f"{STAGING}/{self._id}/_record.json"
        self._folder.write_text(staged_manifest_path, json.dumps(manifest, indent=2))
        with _rename_lock:
            self._folder.move(staged_manifest_path, f"{PENDING}/{self._id}.json")
            _apply_renames(self._folder, manifest)


def recover_pending_commit(folder: Folder) -> None:
    """Complete any commit that was interrupted while applying its renames."""
    with _rename_lock:
        for entry in folder.entries(PENDING):
            _apply_renames(
                folder, json.loads(folder.read_text(f"{PENDING}/{entry.name}"))
            )


def _apply_renames(folder: Folder, manifest: dict) -> None:
    """Apply the renames in a commit manifest, skipping those already applied."""
    transaction_id = manifest["id"]
    for name in manifest["retired"]:
        retired_path = f"{RETIRED}/{transaction_id}/{name}"
        if not folder.exists(retired_path):
            folder.move(name, retired_path)
    for name, target in manifest["published"].items():
        staged_path = f"{STAGING}/{transaction_id}/{name}"
        if folder.exists(staged_path):
            folder.move(staged_path, target)
    folder.move(
        f"{PENDING}/{transaction_id}.json", f"{COMMITTED}/{transaction_id}.json"
    )
