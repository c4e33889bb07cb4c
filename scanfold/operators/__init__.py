"""DataFrame-to-DataFrame operators: one adapter per scanner, the conforming step, validation and
the bug-bounty export."""
