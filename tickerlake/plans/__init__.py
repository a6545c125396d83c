"""Jobs: each module holds DataFrame functions, their table-folder jobs and reference SQL."""
