"""Small views over the feeds for inspecting a build one operation at a time.

Each view uses a single operator or one part of a build step, and doubles as a usage example.
"""
