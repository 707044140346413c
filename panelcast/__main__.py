"""Run the stages from a shell or a scheduler: `python -m panelcast --help`."""

from panelcast.cli import main

if __name__ == "__main__":
    main()
