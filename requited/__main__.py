from requited.cli import main

raise SystemExit(main())
