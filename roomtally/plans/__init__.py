"""Jobs: each module holds DataFrame transforms and the (spark, root) jobs built on them."""
