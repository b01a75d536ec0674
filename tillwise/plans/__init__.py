"""Business logic, expressed as DataFrame transformations.

None writes an output. Some eagerly materialize intermediate results in the shared folder.
"""
