"""Writers: stream appends, snapshot overwrites, versioned state tables and the run audit."""
