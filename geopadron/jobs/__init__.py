"""End-to-end batch jobs. Each can be interrupted at any time and safely rerun."""
