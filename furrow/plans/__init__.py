"""Named jobs over a folder of tables, composing the operators into the panel's plans."""
