"""Writers for dump directories, bulk request files and live search clusters."""
