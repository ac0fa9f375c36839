"""Build pipeline: step definitions, their inputs and outputs, and orchestration."""
