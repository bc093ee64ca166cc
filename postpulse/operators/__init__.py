"""DataFrame-to-DataFrame operators; none performs I/O."""
