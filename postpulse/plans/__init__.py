"""Named jobs over a folder of tables, and the reference SQL that states
what several of them return."""
