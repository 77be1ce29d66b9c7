"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and tokenisation.

Operators select the ``doc_id`` and ``text`` columns by name and ignore all others, so extra columns never
collide with internal ones. Unless documented otherwise, null text is treated as empty, every input row
produces its own result even if its id is null or duplicated, and empty input produces empty output.
"""

from gazeloom.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
